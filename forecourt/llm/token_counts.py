"""Per-document token counts, computed without building token id sequences.

A tokenizer splits text into pre-tokens and encodes each independently, so a document's token count
is the sum of frequency times subword piece count over its pre-tokens. Pieces are counted once per
distinct pre-token. Common pre-tokens, which would be hot join keys, are broadcast for a map-side
join; only the rare ones are shuffled.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.keyed_rows import build_keyed_rows
from forecourt.llm.common.tasks import map_rows
from forecourt.llm.common.tokenizing import SharedTokenizer
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    max_common: int = 300_000,
    sampled_documents: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``documents``.

    Up to ``max_common`` pre-tokens that recur in a sample of about ``sampled_documents`` documents
    are broadcast. Both settings affect only the join strategy, never the counts.

    Null text is treated as empty and has no tokens; long text is never truncated. Rows with null
    or duplicate ids are counted separately. Other columns are ignored, and empty input returns an
    empty result.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    keyed = build_keyed_rows(documents, "doc_id", "text")
    texts = keyed.distinct.select("key", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.sample(min(1.0, sampled_documents / max(texts.count(), 1)), seed=0)
    common_pieces = spark.sparkContext.broadcast(
        _count_common_pieces(sample, tokenizer, max_common)
    )

    def count_common_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        pre_tokenize = tokenizer.load().pre_tokens
        piece_counts = common_pieces.value
        for key, text in rows:
            n_tokens, rare_counts = 0, {}
            for pre_token, frequency in Counter(pre_tokenize(text)).items():
                if (n_pieces := piece_counts.get(pre_token)) is None:
                    rare_counts[pre_token] = frequency
                else:
                    n_tokens += frequency * n_pieces
            yield key, len(text.encode()), n_tokens, list(rare_counts), list(
                rare_counts.values()
            )

    schema = "key long, n_bytes long, common long, pre_token array<string>, frequency array<long>"
    partial_counts = materialize(map_rows(texts, count_common_tokens, schema))
    rare_pre_tokens = partial_counts.select(
        "key", F.inline(F.arrays_zip("pre_token", "frequency"))
    )
    rare_pieces = materialize(
        _count_pieces(rare_pre_tokens.select("pre_token").distinct(), tokenizer)
    )
    rare_totals = (
        lookup(rare_pre_tokens, rare_pieces, "pre_token")
        .groupBy("key")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare"))
    )
    totals = partial_counts.select("key", "n_bytes", "common").join(
        rare_totals, "key", "left"
    )
    n_tokens = (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_tokens")
    return keyed.annotate(totals).select(
        F.col("id").alias("doc_id"), "n_bytes", n_tokens
    )


def _count_common_pieces(
    sample: DataFrame, tokenizer: SharedTokenizer, limit: int
) -> dict[str, int]:
    """Return piece counts for the sample's top ``limit`` short pre-tokens by document frequency."""

    def extract_distinct_pre_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        pre_tokenize = tokenizer.load().pre_tokens
        return ((list(set(pre_tokenize(text))),) for _, text in rows)

    pre_tokenized = map_rows(
        sample, extract_distinct_pre_tokens, "pre_tokens array<string>"
    )
    doc_freqs = (
        pre_tokenized.select(F.explode("pre_tokens").alias("pre_token"))
        .groupBy("pre_token")
        .count()
    )
    recurring = doc_freqs.filter(
        (F.col("count") > 1) & (F.octet_length("pre_token") <= 64)
    )
    most_common = (
        recurring.orderBy(F.desc("count"), "pre_token").limit(limit).select("pre_token")
    )
    piece_counts = (
        _count_pieces(most_common.repartition(8), tokenizer).toArrow().to_pydict()
    )
    return dict(zip(piece_counts["pre_token"], piece_counts["pieces"]))


def _count_pieces(pre_tokens: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    def with_piece_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        count_pieces = tokenizer.load().count_pieces
        return ((pre_token, count_pieces(pre_token)) for (pre_token,) in rows)

    return map_rows(pre_tokens, with_piece_counts, "pre_token string, pieces long")
