"""Toxicity scoring with gradient-boosted trees and probability calibration.

The lexicon used by the features is itself learnt from the labels. To avoid target leakage, each
example's features use an out-of-fold lexicon, so the trees see the same kinds of lexicon errors as
on unseen text. One fold is also held out from tree training to fit the isotonic calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.keyed_rows import sample_labelled_examples
from forecourt.llm.common.tasks import map_rows
from forecourt.llm.shingles import hash_multipliers, min_hashes, shingle_set
from forecourt.llm.toxic_features import FeatureExtractor, features
from forecourt.llm.toxic_lexicon import choose_terms, find_term_occurrences
from forecourt.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
"""Minimum score at which a text is classified as toxic."""

_NUM_FOLDS = 5
_BANDS, _HASHES_PER_BAND = 8, 4


@dataclass(frozen=True)
class ToxicityModel:
    """A learnt lexicon and a calibrated classifier that maps text features to a toxicity score."""

    lexicon: frozenset[str]
    calibrated_trees: PipelineModel | None
    """``None`` unless the training data contained both classes. Every score is 0.5 without it."""

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 12_000,
        max_terms: int = 4000,
        n_trees: int = 12,
        max_depth: int = 3,
    ) -> "ToxicityModel":
        """Train on up to ``max_examples`` documents whose ``doc_id`` has a 0/1 ``toxic`` label.

        Null labels and labels with no matching document are skipped; conflicting labels resolve
        to 1. The lexicon is selected from ``max_terms`` candidates.
        """
        valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
            "toxic in (0, 1)"
        )
        examples = sample_labelled_examples(
            documents, valid_labels, "toxic", max_examples
        )
        label_by_id = _deduplicate_examples(examples)
        n_toxic = sum(label_by_id.values())
        if n_toxic in (0, len(label_by_id)):
            return cls(frozenset(), None)

        # Stratify the folds by sorting on the label and assigning ids round-robin.
        sorted_ids = sorted(label_by_id, key=label_by_id.get)
        folds = [frozenset(sorted_ids[fold::_NUM_FOLDS]) for fold in range(_NUM_FOLDS)]
        examples = examples.filter(f"doc_id IN ({', '.join(map(str, label_by_id))})")
        fit_lexicon = partial(
            choose_terms,
            find_term_occurrences(examples, max_terms),
            n_toxic / len(label_by_id),
        )
        train_set = calibration_set = _extract_features(
            examples, folds, list(map(fit_lexicon, folds))
        )
        if min(n_toxic, len(label_by_id) - n_toxic) >= _NUM_FOLDS:
            train_set, calibration_set = train_set.filter("fold > 0"), train_set.filter(
                "fold = 0"
            )
        booster = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.2,
            minInstancesPerNode=5,
            seed=0,
        ).fit(train_set)
        calibrator = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        ).fit(booster.transform(calibration_set))
        return cls(fit_lexicon(), PipelineModel([booster, calibrator]))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, its toxicity probability based on text alone.

        Null text is scored as empty, and long text is never truncated. Identical texts get the
        same score, and null or duplicate ids are preserved. Other columns are ignored, and empty
        input returns an empty result.
        """
        return self._with_score(documents.select("doc_id", "text")).select(
            "doc_id", "score"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        scored = self._with_score(documents.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("score") < threshold).select("row.*")

    def _with_score(self, df: DataFrame) -> DataFrame:
        if self.calibrated_trees is None:
            return df.withColumn("score", F.lit(0.5))
        featurized = df.withColumn(
            "features", array_to_vector(features("text", self.lexicon))
        )
        return self.calibrated_trees.transform(featurized)


def _deduplicate_examples(examples: DataFrame) -> dict[int, int]:
    """Return labels by id for examples sharing no MinHash band with an earlier same-label example.

    Otherwise, duplicates of one toxic text would make all its rare words look abusive.
    """

    def with_bands(rows: Iterator[tuple]) -> Iterator[tuple]:
        multipliers = hash_multipliers(_BANDS * _HASHES_PER_BAND)
        for doc_id, label, text in rows:
            yield doc_id, label, min_hashes(
                shingle_set(text.encode(), 5), multipliers
            ).view("i8")

    banded = map_rows(examples, with_bands, "doc_id long, label int, bands array<long>")
    label_by_id, seen_bands = {}, {0: set(), 1: set()}
    for _, doc_id, label, bands in sorted(
        banded.select(F.xxhash64("doc_id"), "*").collect()
    ):
        if seen_bands[label].isdisjoint(bands):
            label_by_id[doc_id] = label
        seen_bands[label].update(bands)
    return label_by_id


def _extract_features(
    examples: DataFrame, folds: list[frozenset[int]], lexicons: list[frozenset[str]]
) -> DataFrame:
    """Return each example's ``fold``, ``label`` and ``features``, using its out-of-fold lexicon."""
    fold_by_id = {doc_id: fold for fold, ids in enumerate(folds) for doc_id in ids}

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        extractors = {lexicon: FeatureExtractor(lexicon) for lexicon in lexicons}
        for doc_id, label, text in rows:
            fold = fold_by_id[doc_id]
            yield doc_id, fold, label, extractors[lexicons[fold]].measure(text)

    schema = "doc_id long, fold int, label int, features array<double>"
    featurized = materialize(
        map_rows(examples.select("doc_id", "label", "text"), featurize, schema)
    )
    # Use one partition: the capped sample is about 1 MB, and boosting scans it dozens of times.
    coalesced = featurized.coalesce(1).sortWithinPartitions("doc_id")
    return coalesced.withColumn("features", array_to_vector("features"))
