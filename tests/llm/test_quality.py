"""Tests for Kneser-Ney scoring against a reference implementation, and for the quality filter."""

import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps

from forecourt.llm import kneser_ney, partial_sums, quality
from forecourt.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey, discounts
from forecourt.llm.ngram_shards import (
    pack_deltas,
    pack_ngrams,
    unpack_deltas,
    unpack_grams,
)
from forecourt.llm.ngram_vocabulary import END, START, token_encoder
from forecourt.llm.quality import drop_low_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, lang string, text string"


def generate_zipf_text(rng, words, length):
    return " ".join(
        rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=length)
    )


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.encode = order, token_encoder()
        grams = [gram for text in texts for gram in self.grams(text)]
        self.outcomes = {gram[-1] for gram in grams} | {"unseen"}
        self.counts = {order: Counter(grams)}
        for n in range(1, order):
            start_grams = [gram[-n:] for gram in grams if gram[-n] == START]
            left_extensions = {gram[-n - 1 :] for gram in grams if gram[-n] != START}
            self.counts[n] = Counter(
                start_grams + [gram[1:] for gram in left_extensions]
            )
        self.taken = {
            n: discounts([list(counts.values()).count(k) for k in (1, 2, 3, 4)])
            for n, counts in self.counts.items()
        }
        self.followers = {}
        for counts in self.counts.values():
            for gram, count in counts.items():
                self.followers.setdefault(gram[:-1], []).append(count)

    def grams(self, text):
        tokens = np.frombuffer(self.encode(text), np.uint64).tolist()
        ids = [START] * (self.order - 1) + tokens + [END]
        return [
            tuple(ids[end - self.order : end])
            for end in range(self.order, len(ids) + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / len(self.outcomes)
        backoff_prob = self.probability(gram[1:])
        follower_counts = self.followers.get(gram[:-1])
        if not follower_counts:
            return backoff_prob
        discount_by_count = (0, *self.taken[len(gram)])
        count = self.counts[len(gram)][gram]
        backoff_mass = sum(discount_by_count[min(freq, 3)] for freq in follower_counts)
        return (
            count - discount_by_count[min(count, 3)] + backoff_mass * backoff_prob
        ) / sum(follower_counts)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_scores_equal_the_textbook_recursion(spark, order):
    rng = random.Random(order)
    words = generate_random_words(rng, 150)
    train_texts = {
        name: [generate_zipf_text(rng, words, 40) for _ in range(size)]
        for name, size in (("a", 80), ("b", 2))
    }
    eval_texts = [
        *EDGE_CASE_TEXTS,
        train_texts["a"][0],
        f"{words[0]} " * 3000,
        *(generate_zipf_text(rng, words, 30) for _ in range(9)),
    ]

    def create_texts_df(rows):
        return spark.createDataFrame(
            rows, "key long, model string, text string"
        ).coalesce(2)

    model = KneserNey.fit(
        create_texts_df(
            [(0, name, text) for name in train_texts for text in train_texts[name]]
        ),
        order,
    )
    queries = dict(
        enumerate(((name, text) for name in "abc" for text in eval_texts), start=-20)
    )
    entropy_df = model.cross_entropy(
        create_texts_df([(key, *row) for key, row in queries.items()])
    )
    actual = {key: rest for key, *rest in entropy_df.collect()}

    ref_models = {
        name: ReferenceNgramModel(texts, order) for name, texts in train_texts.items()
    }
    assert actual.keys() == {
        key for key, (name, _) in queries.items() if name in ref_models
    }
    for key, (n_tokens, cross_entropy) in actual.items():
        name, text = queries[key]
        surprisals = [
            -math.log(ref_models[name].probability(gram))
            for gram in ref_models[name].grams(text)
        ]
        assert n_tokens == len(surprisals) - 1
        assert cross_entropy == pytest.approx(np.mean(surprisals), abs=1e-5)
    context = ref_models["a"].grams(train_texts["a"][0])[5][:-1]
    probabilities = (
        ref_models["a"].probability((*context, token))
        for token in ref_models["a"].outcomes
    )
    assert sum(probabilities) == pytest.approx(1)


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_GROUP", 1000)
    monkeypatch.setattr(kneser_ney, "_TOKENS_PER_PART", 200)
    monkeypatch.setattr(kneser_ney, "_QUESTIONS_PER_COPY", 1000)
    monkeypatch.setattr(kneser_ney, "_SAMPLED_BYTES", 4000)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_are_independent_of_shard_size(spark, small_shards, order):
    test_sharded_scores_equal_the_textbook_recursion(spark, order)


def test_vocabulary_is_partitioned_across_shards(spark, small_shards):
    text = " ".join(f"w{i:04}" for i in range(3000))
    texts_df = spark.createDataFrame(
        [(0, "a", text)], "key long, model string, text string"
    )
    model = KneserNey.fit(texts_df)
    shard_sizes = Counter()
    for row in model._tables_by_top_shard(model._busy_shards(texts_df)).collect():
        shard_sizes[row.shard] += len(unpack_grams(row.grams)) if row.grams else 0
    assert (
        max(shard_sizes.values()) < 1000 and 3 * 3000 < shard_sizes.total() < 5 * 3000
    )


def test_cogroup_output_rows_scale_at_most_linearly_with_corpus_size(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_GROUP", 4000)
    rng = random.Random(6)
    output_dfs = []
    original_apply = PandasCogroupedOps.applyInArrow
    words = generate_random_words(rng, 2000)

    def capture_output(*args):
        output_dfs.append(original_apply(*args))
        return output_dfs[-1]

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", capture_output)
    for size in (120, 360):
        rows = [(key, "a", " ".join(rng.choices(words, k=160))) for key in range(size)]
        texts_df = spark.createDataFrame(
            rows, "key long, model string, text string"
        ).coalesce(1)
        KneserNey.fit(texts_df).cross_entropy(texts_df)
    small_count, large_count = (df.count() for df in output_dfs)
    assert large_count < 3.3 * small_count


def test_multistage_aggregation_of_partial_sums_is_exact(spark, monkeypatch):
    monkeypatch.setattr(partial_sums, "FAN_OUT", 3)
    rng = np.random.default_rng(7)
    rows = []
    token_totals = Counter()
    surprisal_totals = Counter()
    for source_id in range(-10, 10):
        keys = rng.choice([-(2**63), 2**63 - 1, *range(-20, 20)], 30)
        sums = keys, rng.integers(1, 2**33, 30), rng.integers(-(2**50), 2**50, 30)
        rows += zip(
            *partial_sums.partition_sums("a", source_id, [sums], partial_sums.FAN_OUT)
        )
        for key, n_tokens, surprisal in np.transpose(sums).tolist():
            token_totals[key] += n_tokens
            surprisal_totals[key] += surprisal
    totals_df = partial_sums.aggregate_partial_sums(
        spark.createDataFrame(rows, partial_sums.DEALT_SUMS), 20
    )
    assert len(rows) <= 3 * 20
    assert collect_sorted_rows(totals_df) == [
        (key, token_totals[key], surprisal_totals[key]) for key in sorted(token_totals)
    ]


def test_discounts_are_estimated_with_fallback_for_sparse_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([100, 50, 0, 0]) == discounts([10, 1, 90, 1]) == FALLBACK_DISCOUNTS


def test_distinct_tokens_get_distinct_ids():
    text = f'the. cat dog Dog DOG dogs 123 !!! "\x00\\ é {"x" * 70_000} {"x" * 70_001} dog.'
    ids = np.frombuffer(token_encoder()(text), np.uint64).tolist()
    assert [ids.index(token) for token in ids] == [*range(13), 3, 1]


def test_singletons_are_more_likely_than_unseen_words_in_large_vocabulary(spark):
    schema = "key long, model string, text string"
    text = " ".join(f"w{i:05}" for i in range(70_000))
    model = KneserNey.fit(spark.createDataFrame([(0, "a", text)], schema))
    queries_df = spark.createDataFrame(
        [(1, "a", "w69000 w69001"), (2, "a", "w99000 w99001")], schema
    )
    (_, seen_entropy), (_, unseen_entropy) = collect_sorted_rows(
        model.cross_entropy(queries_df), "key", "cross_entropy"
    )
    assert seen_entropy < unseen_entropy - 1


def test_gibberish_is_rejected_in_each_language(spark):
    # Both the languages and the gibberish are synthetic.
    rng, good_docs, gibberish_docs = random.Random(4), [], []
    for lang in ("en", "de", "fr", "es"):
        words = generate_random_words(rng, 8000)
        good_docs += [(lang, generate_zipf_text(rng, words, 400)) for _ in range(150)]
        gibberish_docs += [
            (lang, " ".join(generate_random_words(rng, 200))) for _ in range(5)
        ]
    rows = [(n, *row) for n, row in enumerate(good_docs + gibberish_docs)]
    trusted_df = spark.range(len(good_docs)).toDF("doc_id")
    scores_df = score_quality(
        create_documents_df(spark, rows, DOCUMENT_SCHEMA), trusted_df
    )
    kept = [kept for _, kept in collect_sorted_rows(scores_df, "doc_id", "kept")]
    assert sum(kept[len(good_docs) :]) == 0
    assert sum(kept) >= 0.99 * len(good_docs)


def test_ngram_packing_round_trips():
    grams = np.array([[0, 0, 2**64 - 1], [0, 2**64 - 1, 7], [7, 7, 1]], np.uint64)
    assert unpack_grams(pack_ngrams(grams)).tolist() == grams.tolist()


def test_delta_encoding_round_trips():
    values = np.array([0, 2**63 - 1, -(2**63), -1, 5, 5, 4])
    assert (
        unpack_deltas(pack_deltas(values)).astype(np.int64).tolist() == values.tolist()
    )


def test_threshold_is_computed_per_language(spark, as_if_large):
    rng = random.Random(0)
    vocab_by_lang = {
        "plain": generate_random_words(rng, 8),
        None: generate_random_words(rng, 300),
    }
    rows = [
        (n, lang, generate_zipf_text(rng, vocab_by_lang[lang], 150))
        for n, lang in enumerate([*vocab_by_lang] * 60)
    ]
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(100), 0, None, 999]], "doc_id long"
    )
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (200, "unknown", "?"),
        (201, None, generate_zipf_text(rng, vocab_by_lang[None], 50_000)),
    ]
    low_quality_rows = [
        (300, "plain", rows[1][2]),
        (301, None, rows[1][2].upper()),
        (110, "plain", "# | " * 50),
    ]
    low_quality_rows += [(303, "plain", None), (304, "plain", "")]
    documents_df = create_documents_df(spark, rows + low_quality_rows, DOCUMENT_SCHEMA)

    scores = score_quality(documents_df, trusted_df).collect()
    assert Counter(row.doc_id for row in scores if row.kept) == Counter(
        row[0] for row in rows
    )
    assert len(scores) == len(rows + low_quality_rows)
    thresholds = {row.lang: row.threshold for row in scores}
    assert thresholds["unknown"] is None and 3 * thresholds["plain"] < thresholds[None]
    filtered_df = drop_low_quality(documents_df, trusted_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter(
        collect_sorted_rows(filtered_df, "doc_id", "lang", "text")
    ) == Counter(rows)


def test_batched_scoring_deletes_count_files_and_preserves_scores(spark, monkeypatch):
    rng = random.Random(5)
    words = generate_random_words(rng, 50)
    rows = [
        (n, lang, generate_zipf_text(rng, words, 30))
        for n, lang in enumerate(["en", None] * 15)
    ]
    documents_df = create_documents_df(spark, rows, DOCUMENT_SCHEMA).coalesce(1)
    unbatched_scores = collect_sorted_rows(score_quality(documents_df, documents_df))
    count_files = []
    original_fit = KneserNey.fit

    def fit_with_cleanup_check(texts, order):
        assert not any(file.exists() for file in count_files)
        model = original_fit(texts, order)
        count_files.append(Path(urlparse(model.counts.inputFiles()[0]).path))
        assert count_files[-1].exists()
        return model

    monkeypatch.setattr(KneserNey, "fit", fit_with_cleanup_check)
    monkeypatch.setattr(quality, "_TEXT_BYTES_PER_WAVE", 100)
    monkeypatch.setattr(quality, "_BALANCED_MODELS", 2)
    assert (
        collect_sorted_rows(score_quality(documents_df, documents_df))
        == unbatched_scores
    )
    assert len(count_files) == 2


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    documents_df = create_documents_df(
        spark, [(1, "en", "some words")], DOCUMENT_SCHEMA
    )
    scores_df = score_quality(documents_df, documents_df.limit(0))
    assert collect_sorted_rows(scores_df) == [(1, "en", None, None, None, True)]
