"""Filters documents by perplexity under an n-gram model of trusted text in their language.

A model underestimates the perplexity of its own training data. Each language's trusted documents
are therefore split into two folds by text hash, with one model per fold, and every document is
scored by the model of the other fold. The out-of-fold scores of trusted documents represent good
unseen text, and their quantiles set each language's threshold.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.keyed_rows import (
    KeyedRows,
    build_keyed_rows,
    flag_matching_keys,
    exclude_keys,
)
from forecourt.llm.kneser_ney import KneserNey
from forecourt.operators.groups import union_all
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize, materialize_step

MAX_WAVES = 4
"""Maximum number of sequential model batches. Each frees its disk space for the next."""

_TEXT_BYTES_PER_WAVE = 2**25
_TEXT_BYTES_PER_TASK = 2**25
_BALANCED_MODELS = 64


@dataclass(frozen=True)
class QualityRule:
    """Settings for the n-gram order and the perplexity threshold relative to trusted text."""

    order: int = 3
    quantile: float = 0.995
    """Minimum fraction of a language's trusted documents to keep."""
    fence: float = 4.0
    """The threshold is also at least ``median + fence * (p90 - median)`` in log-perplexity.
    This protects languages with too few trusted documents to estimate a tail quantile."""


def score_quality(
    documents: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold``, ``kept`` per row.

    ``trusted`` lists the ``doc_id`` values of good documents, all of which are used for training. A
    document is kept unless its perplexity is strictly above its language's threshold.

    A null language is treated as a separate language. Without trusted text to score or compare
    against, perplexity or threshold is null and the document is kept. Null text is scored as empty,
    and long texts are not truncated. Rows with null or duplicate ids each get a result. Other
    columns are ignored, and either table may be empty.
    """
    keyed = build_keyed_rows(documents, "doc_id", "lang", "text")
    scored = keyed.annotate(_score_documents(keyed, trusted, rule))
    return scored.drop("key").withColumnRenamed("id", "doc_id")


def drop_low_quality(
    documents: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all their columns."""
    keyed = build_keyed_rows(documents, "doc_id", "lang", "text")
    rejected = _score_documents(keyed, trusted, rule).filter(~F.col("kept"))
    return exclude_keys(keyed.rows, rejected).select("row.*")


def _score_documents(
    keyed: KeyedRows, trusted: DataFrame, rule: QualityRule
) -> DataFrame:
    trusted_ids = trusted.select(F.col("doc_id").alias("id"))
    trusted_keys = keyed.rows.select("key", "id").join(trusted_ids, "id", "left_semi")
    texts = flag_matching_keys(
        keyed.distinct.select("key", "lang", "text"), trusted_keys, "trusted"
    )

    fold = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2))
    train_texts = texts.filter("trusted").withColumn("model", _model_name(fold))
    eval_texts = texts.withColumn("model", _model_name(1 - fold))
    batch_filters, num_tasks = _plan_model_batches(eval_texts)

    def score_batch(batch_filter: Column) -> DataFrame:
        models = KneserNey.fit(
            train_texts.filter(batch_filter).coalesce(num_tasks), rule.order
        )
        return models.cross_entropy(eval_texts.filter(batch_filter).coalesce(num_tasks))

    spark = texts.sparkSession
    entropies = union_all(
        materialize_step(spark, partial(score_batch, batch_filter))
        for batch_filter in batch_filters
    )
    scored = materialize(texts.drop("text").join(entropies, "key", "left"))

    thresholds = materialize(_compute_thresholds(scored.filter("trusted"), rule))
    return lookup(scored, thresholds, "lang", "left", nulls_equal=True).select(
        "key",
        "lang",
        "n_tokens",
        F.exp("cross_entropy").alias("perplexity"),
        F.exp("limit").alias("threshold"),
        F.coalesce(F.col("cross_entropy") <= F.col("limit"), F.lit(True)).alias("kept"),
    )


def _model_name(fold: Column) -> Column:
    return F.concat_ws(":", fold, "lang")


def _plan_model_batches(texts: DataFrame) -> tuple[list[Column], int]:
    """Return filters that split models into batches of similar text size, and the tasks per batch.

    The largest models are greedily assigned to the least-loaded batch, and the rest by hash. A
    batch selects only some rows of each input partition, so one task can read several partitions.
    """
    sizes = texts.groupBy("model").agg(
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("size")
    )
    largest = sizes.orderBy(F.desc("size"), "model").take(_BALANCED_MODELS)
    text_bytes = sum(size for _, size in largest)
    if len(largest) == _BALANCED_MODELS:
        (text_bytes,) = sizes.agg(F.sum("size")).first()
    loads = [0] * max(
        1, min(math.ceil(text_bytes / _TEXT_BYTES_PER_WAVE), len(largest), MAX_WAVES)
    )
    cores = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = cores * (1 + text_bytes // (len(loads) * cores * _TEXT_BYTES_PER_TASK))
    if len(loads) == 1:
        return [F.lit(True)], num_tasks
    assignments = []
    for model, size in largest:
        least_loaded = loads.index(min(loads))
        loads[least_loaded] += size
        assignments += [F.lit(model), F.lit(least_loaded)]
    fallback_batch = F.pmod(F.hash("model"), F.lit(len(loads)))
    batch_id = F.coalesce(
        F.try_element_at(F.create_map(*assignments), "model"), fallback_batch
    )
    return [batch_id == index for index in range(len(loads))], num_tasks


def _compute_thresholds(trusted: DataFrame, rule: QualityRule) -> DataFrame:
    """Compute the maximum allowed cross-entropy for each language.

    Duplicate texts have the same score and count once. Quantiles are computed from a histogram
    with 0.001-nat bins, which is bounded in size and deterministic.
    """
    entropy_bin = (F.ceil(F.col("cross_entropy") * 1000) / 1000).alias("step")
    histogram = (
        trusted.select("lang", "cross_entropy")
        .distinct()
        .groupBy("lang", entropy_bin)
        .count()
    )
    quantiles = F.percentile("step", [0.5, 0.9, rule.quantile], F.col("count"))
    upper_fence = quantiles[0] + rule.fence * (quantiles[1] - quantiles[0])
    return histogram.groupBy("lang").agg(
        F.greatest(quantiles[2], upper_fence).alias("limit")
    )
