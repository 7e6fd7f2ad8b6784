"""A naive Bayes classifier in built-in functions, which gives texts their domain posteriors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize

NUM_BUCKETS = 2**16
"""Words are hashed into so many buckets, which bounds the broadcast model."""

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """For each of the ``domains``, its log prior and its log-likelihood of each word bucket."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    log_likelihoods: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "DomainClassifier":
        """Learn from rows of ``text`` and a non-null ``label``, of which there are few kinds."""
        words = examples.select(
            "label", F.posexplode_outer(_split_words("text")).alias("place", "word")
        )
        counts = materialize(
            words.groupBy("label", _hash_bucket("word")).agg(
                F.count("word").alias("words"),
                F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("texts"),
            )
        )
        totals = sorted(
            counts.groupBy("label").agg(F.sum("words"), F.sum("texts")).collect()
        )

        def log_likelihood(domain: str, all_words: int) -> Column:
            seen = F.sum(F.when(F.col("label") == domain, F.col("words")).otherwise(0))
            return F.log((seen + _SMOOTHING) / (all_words + _SMOOTHING * NUM_BUCKETS))

        by_domain = F.array(
            *(log_likelihood(domain, size) for domain, size, _ in totals)
        )
        table = counts.groupBy("bucket").agg(
            by_domain.cast("array<double>").alias("by_domain")
        )
        return cls(
            [row[0] for row in totals], [math.log(row[2]) for row in totals], table
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """For each unique ``key`` with a ``text``: ``n_words`` and the array of ``posteriors``.

        Words are far from independent, so the evidence is weighed as if a text had only the square
        root of its words. A text without known words gets the priors.
        """
        words = texts.select("key", F.explode_outer(_split_words("text")).alias("word"))
        weighed = words.select("key", _hash_bucket("word")).join(
            F.broadcast(self.log_likelihoods), "bucket", "left"
        )
        evidence = [
            F.sum(F.col("by_domain")[place]) for place in range(len(self.domains))
        ]
        damping = F.sqrt(F.greatest(F.count("by_domain"), F.lit(1)))
        logits = [
            prior + F.coalesce(total, F.lit(0.0)) / damping
            for prior, total in zip(self.log_priors, evidence)
        ]
        summed = weighed.groupBy("key").agg(
            F.count("bucket").alias("n_words"),
            F.array(*logits).cast("array<double>").alias("logits"),
        )
        odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
        all_odds = F.aggregate("odds", F.lit(0.0), lambda total, more: total + more)
        posteriors = F.transform("odds", lambda own: own / all_odds).alias("posteriors")
        return summed.withColumn("odds", odds).select("key", "n_words", posteriors)


def _split_words(text: str) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _hash_bucket(word: str) -> Column:
    return F.when(
        F.isnotnull(word), F.pmod(F.xxhash64(word), F.lit(NUM_BUCKETS))
    ).alias("bucket")
