"""Tests for mixing documents to target domain weights, using synthetic languages."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.mixing import (
    Mixture,
    fit_sampling_rates,
    mix_documents,
    plan_mixture,
)
from tests.llm.support import create_documents_df, generate_random_words
from tests.support import get_physical_plan, collect_sorted_rows

DOMAIN_LABEL_SCHEMA = "doc_id long, domain string"


def fitted(spark, token_counts, posteriors, weights, **mixture_options):
    rows = [
        (n, int(count), list(map(float, posterior)))
        for n, (count, posterior) in enumerate(zip(token_counts, posteriors))
    ]
    schema = "n long, n_tokens long, posteriors array<double>"
    posteriors_df = spark.createDataFrame(rows, schema).coalesce(1).cache()
    rates_df = fit_sampling_rates(
        posteriors_df, weights, Mixture({"any": 1}, **mixture_options)
    )
    return np.array([rate for _, rate in collect_sorted_rows(rates_df, "n", "rate")])


def test_soft_assignments_reach_targets_with_rates_at_both_bounds(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 400)
    total = 0.6 * token_counts.sum()
    weights = [0.3, 0.35, 0.35]
    rates = fitted(
        spark, token_counts, posteriors, weights, total_tokens=total, max_rate=2.5
    )
    assert (rates.min(), rates.max()) == (0, 2.5)
    assert (rates * token_counts) @ posteriors == pytest.approx(
        total * np.array(weights), rel=0.005
    )


def test_unreachable_target_uses_closest_feasible_rates(spark):
    rates = fitted(spark, [100, 10], np.eye(2), [1, 1], total_tokens=100, max_rate=2.0)
    assert rates == pytest.approx([0.5, 2])


def test_sampled_documents_match_target_weights(spark, capsys):
    rng = random.Random(1)
    words = {
        "a": generate_random_words(rng, 50, "abcd"),
        "b": generate_random_words(rng, 50, "wxyz"),
    }
    domains = ["a"] * 800 + ["b"] * 200
    texts = [
        " ".join(rng.choices(words[domain], k=rng.randint(20, 40)))
        for domain in domains
    ]
    bilingual_text = "\n".join(words["a"][:10] + words["b"][:10])
    edge_case_rows = [
        (-1, None),
        (-2, " "),
        (-3, bilingual_text),
        (-4, "x" * 10**6),
        (None, texts[0]),
        (1, texts[1]),
    ]
    documents_df = create_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    labels = [
        *list(enumerate(domains))[::10],
        (5, None),
        (None, "a"),
        (6, "unweighted"),
    ]
    labels_df = create_documents_df(spark, labels, DOMAIN_LABEL_SCHEMA)
    mixture = Mixture({"a": 1, "b": 1, "absent": 5})

    plan_df = plan_mixture(documents_df, labels_df, mixture)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan_df, capsys))
    plan_rows = plan_df.collect()
    by_id = {row.doc_id: row for row in plan_rows}
    assert len(plan_rows) == len(texts) + len(edge_case_rows)
    assert [by_id[n].n_tokens for n in (-1, -2, -3, -4)] == [0, 0, 20, 1]
    assert by_id[-1].posteriors == pytest.approx({"a": 0.8, "b": 0.2})
    assert by_id[-3].posteriors["b"] > 100 * by_id[0].posteriors["b"]
    target_tokens = sum(row.n_tokens for row in plan_rows) / 2
    for domain in words:
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in plan_rows
        )
        assert expected_tokens == pytest.approx(target_tokens, rel=1e-3)
        sampled_token_counts = (
            by_id[n].copies * by_id[n].n_tokens
            for n, doc_domain in enumerate(domains)
            if doc_domain == domain
        )
        assert sum(sampled_token_counts) == pytest.approx(target_tokens, rel=0.08)

    mixed_df = mix_documents(documents_df.repartition(3), labels_df, mixture)
    assert mixed_df.columns == documents_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == Counter(
        (row.doc_id,) for row in plan_rows for _ in range(row.copies)
    )


@pytest.mark.parametrize(
    ("text", "labels"), [("a b", []), ("", [(1, "a")])], ids=["no labels", "no words"]
)
def test_keeps_each_document_once_without_training_data(spark, text, labels):
    documents_df = create_documents_df(spark, [(1, text)])
    labels_df = spark.createDataFrame(labels, DOMAIN_LABEL_SCHEMA)
    plan_df = plan_mixture(documents_df, labels_df, Mixture({"a": 1}))
    assert collect_sorted_rows(plan_df, "rate", "copies") == [(1, 1)]


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
