"""Flattens reply trees into conversations by selecting the top-ranked root-to-leaf paths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import chat_template
from forecourt.operators.groups import union_all
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize


def format_reply_trees(
    messages: DataFrame, branches_per_tree: int | None = 1
) -> DataFrame:
    """Format each tree's top ``branches_per_tree`` branches (all if ``None``) as conversations.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Branches are ranked by mean score, then by length, then by lowest leaf id. The result has
    ``tree_id``, ``leaf_id``, ``rank``, ``score``, the formatted ``text`` and its ``loss_spans``.

    A message with a null or missing parent is a root, and one whose ancestors form a cycle is
    dropped. Null scores are skipped, a null role or text is treated as empty, and texts are never
    truncated. A null tree id is a valid tree. Rows are deduplicated by message id, keeping the
    maximum values. Other columns are ignored, and empty input produces an empty result.
    """
    parent = F.when(F.isnotnull("parent_id"), _node_key("parent_id", messages))
    keyed = messages.select(
        _node_key("message_id", messages).alias("node"),
        parent.alias("parent"),
        "score",
        "role",
        "text",
    )
    nodes = materialize(
        keyed.groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("score").alias("score")
        )
    )
    path_nodes = materialize(
        lookup(find_root_paths(nodes), nodes.drop("parent"), "node")
    )

    # Round so that floating-point summation order can't affect tie-breaking.
    mean_score = F.round(F.avg(F.col("score").cast("double")), 9).alias("score")
    branches = path_nodes.groupBy("leaf").agg(mean_score, F.count("*").alias("length"))
    rank_window = Window.partitionBy("leaf.tree").orderBy(
        F.desc("score"), F.desc("length"), "leaf"
    )
    ranked = branches.withColumn("rank", F.row_number().over(rank_window))
    if branches_per_tree is not None:
        ranked = ranked.filter(F.col("rank") <= branches_per_tree)

    # Join the texts after filtering, so they are never copied for discarded branches.
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = keyed.groupBy("node").agg(F.max(F.struct(role, text)).alias("turn"))
    branch_turns = lookup(
        path_nodes.drop("score").join(ranked, "leaf"),
        turns,
        "node",
        keys_like=path_nodes,
    )
    ordered_turns = F.sort_array(F.collect_list(F.struct("height", "turn")), asc=False)[
        "turn"
    ]
    conversations = branch_turns.groupBy("leaf", "rank", "score").agg(
        ordered_turns.alias("turns")
    )
    return conversations.select(
        F.col("leaf.tree").alias("tree_id"),
        F.col("leaf.message").alias("leaf_id"),
        "rank",
        "score",
        chat_template.render_conversation(F.col("turns")).alias("text"),
        chat_template.loss_spans(F.col("turns")).alias("loss_spans"),
    )


def find_root_paths(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` on the path from each ``leaf`` to its root, with ``height`` in edges.

    ``nodes`` has a unique ``node`` and its ``parent``. Uses pointer jumping: each self-join doubles
    the distance covered by the paths and ancestor pointers, so depth d takes log2(d) passes.
    """
    edges = nodes.filter(F.isnotnull("parent")).select(
        "node", F.col("parent").alias("ancestor")
    )
    existing = nodes.select(F.col("node").alias("ancestor"))
    jumps = materialize(lookup(edges, existing, "ancestor", "left_semi"))
    leaves = nodes.join(
        jumps.select(F.col("ancestor").alias("node")).distinct(), "node", "anti"
    )
    frontier = materialize(
        leaves.select(
            F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")
        )
    )

    paths = [frontier]
    stride = 1
    remaining = jumps.count()
    while remaining:
        with_ancestor = materialize(lookup(frontier, jumps, "node"))
        ancestor_height = (F.col("height") + stride).alias("height")
        paths.append(
            with_ancestor.select(
                "leaf", F.col("ancestor").alias("node"), ancestor_height
            )
        )
        frontier = with_ancestor.drop("ancestor").unionByName(paths[-1])

        doubled = lookup(jumps.toDF("start", "node"), jumps, "node")
        jumps = materialize(doubled.select(F.col("start").alias("node"), "ancestor"))
        stride = 2 * stride
        prev_remaining = remaining
        remaining = jumps.count()
        if remaining == prev_remaining:
            # In a tree some node reaches its root on every pass, so the rest lead into cycles.
            return union_all(paths).join(
                jumps.select(F.col("node").alias("leaf")), "leaf", "anti"
            )
    return union_all(paths)


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, integer ``turn``, ``role`` and ``text`` to single-branch trees.

    Every row is a message. Null turns sort last, and ties are broken by role and text.
    Unique, consecutive turn numbers are reused as message ids, so only the texts of the other
    conversations are shuffled for renumbering.
    """
    turn = F.col("turn").cast("long")
    rows = conversations.select("conv_id", turn.alias("turn"), "role", "text")
    size = F.count("*")
    span = F.try_subtract(F.max(turn), F.min(turn))
    is_consecutive = (F.count_distinct(turn) == size) & F.equal_null(span, size - 1)
    non_consecutive = materialize(
        rows.groupBy("conv_id").agg(is_consecutive.alias("even")).filter("NOT even")
    )
    consecutive_rows, to_renumber = (
        lookup(rows, non_consecutive, "conv_id", how, nulls_equal=True)
        for how in ("left_anti", "left_semi")
    )

    sort_cols = map(F.asc_nulls_last, ("turn", "role", "text"))
    turn_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    return consecutive_rows.unionByName(
        to_renumber.withColumn("turn", turn_number)
    ).select(
        F.col("conv_id").alias("tree_id"),
        turn.alias("message_id"),
        F.try_subtract(turn, F.lit(1)).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def _node_key(id_column: str, messages: DataFrame) -> Column:
    """Build a composite key that identifies a message across trees."""
    message_id = F.col(id_column).cast(messages.schema["message_id"].dataType)
    return F.struct(F.col("tree_id").alias("tree"), message_id.alias("message"))
