"""Similarity self-join for strings that share a blocking key and are at most two edits apart.

Most blocks hold only a few rows, which are compared pairwise. That has quadratic cost, so large
blocks are split first. If a string is split into three segments, two edits leave at least one of
them intact; similar strings therefore share a segment, and their remainders are also similar (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011). Buckets of strings that share a segment are split
repeatedly until they are small. No pair is lost, so the result is exact on both paths.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.groups import union_all
from forecourt.operators.joins import lookup
from forecourt.operators.sizes import shuffle_partitions
from forecourt.sources.scratch import checkpoint, materialize

MAX_EDITS = 2

SMALL_GROUP = 32
"""Maximum number of rows in a block or bucket for direct pairwise comparison."""

COPIES_PER_TILE = 256
"""Identical strings are salted into tiles of about this many rows to spread a join over tasks."""


def find_similar_pairs(
    rows: DataFrame, id_column: str, block: str, text: str
) -> DataFrame:
    """Return similar pairs as ``id`` (the smaller), ``other_id`` and Levenshtein ``distance``.

    Ids must be unique. Rows with a null block or text are ignored.
    """
    records = checkpoint(
        rows.select(id_column, block, text).toDF("id", "block", "text")
    ).dropna()
    block_sizes = records.groupBy("block").count()
    large_blocks = materialize(
        block_sizes.filter(F.col("count") > SMALL_GROUP).select("block")
    )
    if large_blocks.isEmpty():
        return _compare_directly(records)
    small_block_rows = lookup(records, large_blocks, "block", "left_anti")
    large_block_rows = lookup(records, large_blocks, "block", "left_semi")
    return _compare_directly(small_block_rows).unionByName(
        _compare_in_buckets(large_block_rows)
    )


def _compare_directly(records: DataFrame) -> DataFrame:
    candidates = records.join(_add_other_prefix(records, "id", "text"), "block")
    unique_pairs = candidates.filter(F.col("id") < F.col("other_id"))
    return _filter_by_distance(unique_pairs).select("id", "other_id", "distance")


def _compare_in_buckets(records: DataFrame) -> DataFrame:
    """Match the distinct strings, then expand the matches into pairs of row ids."""
    distinct_strings = materialize(
        records.groupBy("block", "text").agg(
            F.min("id").alias("spelling"),
            F.ceil(F.count("*") / COPIES_PER_TILE).alias("tiles"),
        )
    )
    salted = checkpoint(
        lookup(records, distinct_strings, ["block", "text"]).select(
            "id", "spelling", F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile")
        )
    )
    # Repartition explicitly: a few rows fan out into many pairs, but based on the input size
    # Spark would use a single task.
    num_partitions = shuffle_partitions(records)
    pairs = (
        _match_similar_strings(distinct_strings)
        .withColumn("tile", _explode_range(0, F.col("tiles") - 1))
        .repartition(num_partitions, "spelling", "tile")
        .join(salted, ["spelling", "tile"])
        .withColumn("other_tile", _explode_range(0, F.col("other_tiles") - 1))
        .repartition(num_partitions, "other_spelling", "other_tile")
        .join(
            _add_other_prefix(salted, "id", "spelling", "tile"),
            ["other_spelling", "other_tile"],
        )
        .filter((F.col("distance") > 0) | (F.col("id") < F.col("other_id")))
    )
    return pairs.select(
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
        "distance",
    )


def _match_similar_strings(strings: DataFrame) -> DataFrame:
    """Return each pair of similar strings once, shorter first, plus each string's self-match."""
    members = union_all(_small_buckets(strings)).drop("rest", "size")
    hosts = members.filter("is_host").drop("is_host")
    probes = _add_other_prefix(members.drop("is_host"), "spelling", "tiles", "text")
    length_diff = F.length("other_text") - F.length("text")
    candidates = hosts.join(probes, ["bucket", "block"]).filter(
        (length_diff > 0) | (F.col("spelling") < F.col("other_spelling"))
    )
    columns = ["spelling", "tiles", "other_spelling", "other_tiles", "distance"]
    self_matches = strings.select("spelling", "tiles", "spelling", "tiles", F.lit(0))
    return (
        _filter_by_distance(candidates).select(columns).distinct().union(self_matches)
    )


def _small_buckets(strings: DataFrame) -> Iterator[DataFrame]:
    """Yield the members of fully split buckets. Every similar pair shares at least one bucket.

    A bucket is segmented by the length of its hosts (``is_host``), the shorter strings of its
    pairs. ``rest`` is the part of a member that the bucket has not matched yet, and ``size`` is
    its length for a host. Once ``size`` is down to two, all hosts are similar to one another, so
    comparing them costs no more than emitting the pairs.
    """
    length = F.length("text")
    pending = strings.withColumn(
        "size", _explode_range(F.greatest(length - MAX_EDITS, F.lit(0)), length)
    )
    pending = pending.withColumns(
        {
            "bucket": F.xxhash64("block", "size"),
            "rest": F.col("text"),
            "is_host": F.col("size") == length,
        }
    )
    needs_split = (F.col("members") > SMALL_GROUP) & (F.col("size") > MAX_EDITS)
    while not pending.isEmpty():
        members = _split_buckets(_strip_common_affixes(pending))
        candidate_buckets = materialize(
            members.groupBy("bucket")
            .agg(F.count("*").alias("members"), F.bool_or("is_host").alias("has_host"))
            .filter(F.col("has_host") & (F.col("members") > 1))
            .drop("has_host")
        )
        # Deduplicate, since a repetitive string can reach the same bucket through several shifts.
        with_counts = materialize(
            lookup(members, candidate_buckets, "bucket").distinct()
        )
        yield with_counts.filter(~needs_split).drop("members")
        pending = with_counts.filter(needs_split).drop("members")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, as they can't help split it."""
    rest, size = F.col("rest"), F.col("size")
    affix_lengths = members.groupBy("bucket").agg(
        _common_prefix_length(rest).alias("head"),
        _common_prefix_length(F.reverse(rest)).alias("tail"),
    )
    prefix_len = F.least("head", size)
    affix_len = F.least(prefix_len + F.col("tail"), size)
    updates = {
        "rest": rest.substr(prefix_len + 1, F.length(rest) - affix_len),
        "size": size - affix_len,
    }
    joined = lookup(members, materialize(affix_lengths), "bucket")
    return joined.withColumns(updates).drop("head", "tail")


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate expression for the length of the group's longest common prefix."""
    min_text, max_text = F.min(text), F.max(text)
    lengths = F.sequence(F.lit(0), F.length(min_text))
    return (
        F.size(F.filter(lengths, lambda n: max_text.startswith(F.left(min_text, n))))
        - 1
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each member to one bucket per substring of ``rest`` that could match a host segment.

    An intact segment's shift is bounded by the number of segments before it and, measured from
    the end of the string, by the number of segments after it.
    """
    rest, size, segment, shift = map(F.col, ("rest", "size", "segment", "shift"))
    length_diff = F.length(rest) - size
    segments_after = MAX_EDITS - segment
    min_shift = F.greatest(-segment, length_diff - segments_after)
    max_shift = F.least(segment, length_diff + segments_after)
    start, end = (
        F.floor(size * boundary / (MAX_EDITS + 1))
        for boundary in (segment, segment + 1)
    )
    position = (start + shift + 1).cast("int")
    width = (end - start).cast("int")
    updates = {
        "bucket": F.xxhash64("bucket", segment, rest.substr(position, width)),
        "rest": F.overlay(rest, F.lit(""), position, width),
        "size": size - width,
        "is_host": F.col("is_host") & (shift == 0),
    }
    return (
        members.withColumn("segment", _explode_range(0, MAX_EDITS))
        .withColumn("shift", _explode_range(min_shift, max_shift))
        .withColumns(updates)
        .drop("segment", "shift")
    )


def _filter_by_distance(candidates: DataFrame) -> DataFrame:
    # With a threshold, levenshtein exits early and returns -1 if the distance exceeds it.
    scored = candidates.withColumn(
        "distance", F.levenshtein("text", "other_text", MAX_EDITS)
    )
    return scored.filter(F.col("distance") >= 0)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _add_other_prefix(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({column: f"other_{column}" for column in columns})
