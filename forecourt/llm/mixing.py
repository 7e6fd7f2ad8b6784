"""Mixes a corpus to target weights when its documents belong to domains only with a probability.

A classifier trained on a labelled table gives each document its domain posteriors p. Drawn at a
rate r, a document of t tokens adds r·t·p to the domains' expected totals. The rates are fitted to
the targets by least squares with projected gradient steps. Each step is one aggregation over
the documents, whose rates never leave the cluster. Only built-in functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.keyed_rows import (
    KeyedRows,
    build_keyed_rows,
    sample_labelled_examples,
    flag_matching_keys,
)
from forecourt.llm.domains import DomainClassifier
from forecourt.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 8
_HEADROOM = 0.95
"""The share of the scarcest domain's most that the default budget asks for. The last of its
tokens are spread thinly over other domains' documents."""


@dataclass(frozen=True)
class Mixture:
    """The wanted share of tokens per domain. A token is a run of characters between white space."""

    weights: Mapping[str, float]
    total_tokens: float | None = None
    """By default the size of the corpus, or less if a domain can't fill its share of that."""
    max_rate: float = 4.0
    """The most times that a document may be drawn on average; 1 never repeats one."""
    max_examples: int = 20_000
    """The most labelled documents that the classifier learns from."""
    max_steps: int = 60
    tolerance: float = 1e-4
    """The fit ends when a step changes no domain's total by this share of all tokens."""
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=-1) < 0 or not any(self.weights.values()):
            raise ValueError("Weights must not be negative, and one must be positive.")


def plan_mixture(
    documents: DataFrame, labelled: DataFrame, mixture: Mixture
) -> DataFrame:
    """For each row: ``doc_id``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies``.

    ``labelled`` gives some ``doc_id`` values a ``domain``. ``copies`` is the rate, rounded up or
    down at random by a hash of the id. Targets that the rates can't reach are met as nearly as
    possible. Labels without a weight are ignored, and the weight of a domain without examples is
    shared among the others. If there are no examples at all, every rate is 1, or the most allowed.

    A null or empty text has no tokens and the prior as its posterior; a long one counts whole. Rows
    with null or repeated ids each count and get a result. Other columns are ignored, and an empty
    table gives an empty result.
    """
    plan = _build_sampling_plan(
        build_keyed_rows(documents, "doc_id", "text"), documents, labelled, mixture
    )
    return plan.drop("key").withColumnRenamed("id", "doc_id")


def mix_documents(
    documents: DataFrame, labelled: DataFrame, mixture: Mixture
) -> DataFrame:
    """Each document, with all its columns, as many times as ``plan_mixture`` says."""
    keyed = build_keyed_rows(documents, "doc_id", "text")
    plan = _build_sampling_plan(keyed, documents, labelled, mixture)
    # The copies reach the documents as one bitmap per binary digit, so no text is shuffled.
    rows = keyed.rows.withColumn("copies", F.lit(0))
    for digit in range(math.ceil(mixture.max_rate).bit_length()):
        marked = flag_matching_keys(
            rows, plan.filter(F.bit_get("copies", F.lit(digit)) == 1), "is_set"
        )
        copies = F.col("copies") + F.col("is_set").cast("int") * 2**digit
        rows = marked.withColumn("copies", copies).drop("is_set")
    return rows.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def fit_sampling_rates(
    members: DataFrame, weights: Sequence[float], mixture: Mixture
) -> DataFrame:
    """Add a ``rate`` to rows of ``n_tokens`` and ``posteriors``, an array in the weights' order.

    Errors are measured in the metric of the posteriors' Gram matrix. A whole gradient step then
    lands on the targets by the smallest change of rates, and only the projection back into
    [0, ``max_rate``] calls for another.
    """
    if not any(weights):
        return members.withColumn("rate", F.lit(min(1.0, mixture.max_rate)))
    shares = np.array(weights) / sum(weights)
    posteriors = [F.col("posteriors")[place] for place in range(len(weights))]

    def token_sums(rows: DataFrame, factors: list[Column]) -> np.ndarray:
        sums = rows.agg(
            *(F.sum(F.col("n_tokens") * factor) for factor in factors)
        ).first()
        return np.array([total or 0.0 for total in sums])

    gram = token_sums(members, [p * q for p in posteriors for q in posteriors])
    gram = gram.reshape(len(weights), -1)
    supply = gram.sum(axis=1)
    inverse = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
    fillable = (
        _HEADROOM * mixture.max_rate * min(supply[shares > 0] / shares[shares > 0])
    )
    budget = (
        min(supply.sum(), fillable)
        if mixture.total_tokens is None
        else mixture.total_tokens
    )

    even_rate = min(budget / supply.sum() if supply.any() else 1.0, mixture.max_rate)
    rated = members.withColumn("rate", F.lit(float(even_rate)))
    totals = even_rate * supply
    for step in range(1, mixture.max_steps + 1):
        pulls = inverse @ (budget * shares - totals)
        descended = F.col("rate") + sum(
            p * float(pull) for p, pull in zip(posteriors, pulls)
        )
        projected = F.least(F.greatest(descended, F.lit(0.0)), F.lit(mixture.max_rate))
        rated = rated.withColumn("rate", projected)
        if step % _CHECKPOINT_INTERVAL == 0:
            rated = materialize(rated)
        before = totals
        totals = token_sums(rated, [F.col("rate") * p for p in posteriors])
        if np.abs(totals - before).max() <= mixture.tolerance * budget:
            break
    return rated


def _build_sampling_plan(
    keyed: KeyedRows, documents: DataFrame, labelled: DataFrame, mixture: Mixture
) -> DataFrame:
    domain = F.col("domain").cast("string")
    wanted = labelled.filter(domain.isin(*mixture.weights)).select(
        "doc_id", domain.alias("domain")
    )
    examples = sample_labelled_examples(
        documents, wanted, "domain", mixture.max_examples
    )
    classifier = DomainClassifier.fit(examples)
    predicted = classifier.predict(keyed.distinct).withColumnRenamed(
        "n_words", "n_tokens"
    )

    weights = [mixture.weights[name] for name in classifier.domains]
    rated = fit_sampling_rates(materialize(keyed.annotate(predicted)), weights, mixture)
    luck = F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "key"), 11) / 2.0**53
    names = F.lit(list(classifier.domains)).cast("array<string>")
    return rated.select(
        "key",
        "id",
        "n_tokens",
        F.map_from_arrays(names, "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + luck).alias("copies"),
    )
