"""Tests for toxicity features and scores. The abusive sentences are synthetic test data."""

import random

import pytest

from forecourt.llm.toxic_features import FEATURES, FeatureExtractor
from forecourt.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def measure(text, *terms):
    return dict(
        zip(FEATURES, FeatureExtractor(frozenset(terms)).measure(text), strict=True)
    )


def test_extracts_features_from_sentence():
    assert measure("You are SUCH an 1d10t, a real zorkling and zor!", "zork") == {
        "abusive_words": 2,
        "abuse_density": 0.2,
        "listed_insult_density": 0.1,
        "learnt_term_density": 0.1,
        "second_person_density": 0.1,
        "second_person_proximity": 0.25,
        "capitals_rate": 0.1,
        "punctuation_rate": 0.2,
        "exclamation_rate": 0.1,
        "obfuscation_rate": 0.1,
        "obfuscated_abuse_rate": 0.1,
    }
    assert set(measure(None).values()) == {0}


@pytest.mark.parametrize(
    "word",
    ["IDIOT!!", "i.d.i.o.t", "stuuupid", "$cum", "(m0ron)", "hey,loser", "foooool"],
)
def test_detects_obfuscated_insults(word):
    assert measure(f"{word} idiom closer")["abusive_words"] == 1


def test_learns_unlisted_insult_but_ignores_terms_from_duplicated_text(spark):
    rng = random.Random(0)
    words = generate_random_words(rng, 60)

    def make_text(*extra_words):
        return " ".join(
            rng.sample([*rng.choices(words, k=40), *extra_words], 40 + len(extra_words))
        )

    toxic_texts = [
        make_text(f"zork{suffix}") for suffix in generate_random_words(rng, 50)
    ]
    duplicated_text = make_text("zorkle", "quux")
    toxic_texts += [f"{duplicated_text} {word}" for word in words[:20]]
    texts = toxic_texts + [make_text() for _ in range(400)] + EDGE_CASE_TEXTS
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (None, 1),
        (80, None),
        (0, 1),
    ]
    model = ToxicityModel.fit(
        create_documents_df(spark, enumerate(texts)),
        create_documents_df(spark, labels, LABEL_SCHEMA),
    )

    non_toxic_rows = [
        (1, make_text()),
        (2, make_text("quux")),
        (2, make_text()),
        (3, None),
        (3, ""),
        (None, "?"),
    ]
    documents_df = create_documents_df(
        spark,
        [
            *non_toxic_rows,
            (4, make_text("Zorkish!")),
            (5, make_text() * 3000 + " z0rks"),
        ],
    )
    scores = collect_sorted_rows(model.score(documents_df))
    assert [doc_id for doc_id, score in scores if TOXICITY_THRESHOLD <= score <= 1] == [
        4,
        5,
    ]
    assert [doc_id for doc_id, score in scores if 0 <= score < 0.1] == [
        1,
        2,
        2,
        3,
        3,
        None,
    ]
    filtered_df = model.drop_toxic(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert set(collect_sorted_rows(filtered_df, "doc_id", "text")) == set(
        non_toxic_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 1)]])
def test_insufficient_labels_produce_neutral_scores(spark, labels):
    documents_df = create_documents_df(spark, [(1, "fine"), (2, "idiot")])
    model = ToxicityModel.fit(documents_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert collect_sorted_rows(model.score(documents_df)) == [(1, 0.5), (2, 0.5)]
    assert model.score(documents_df.limit(0)).isEmpty()
