"""Tests that check fingerprint diffs against a reference paragraph diff."""

import random
from collections import Counter

from forecourt.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_snapshots,
    compare_texts,
    fingerprint,
    paragraph_digests,
    subtract_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import collect_sorted_rows


def count_paragraphs(text):
    return Counter(line.strip() for line in (text or "").split("\n") if line.strip())


def assert_diff_matches(diff, old, new):
    old_counts = count_paragraphs(old)
    new_counts = count_paragraphs(new)
    assert (
        Counter(map(paragraph_digests(old).get, diff.removed))
        == old_counts - new_counts
    )
    assert (
        Counter(map(paragraph_digests(new).get, diff.added)) == new_counts - old_counts
    )
    intersection_size = (old_counts & new_counts).total()
    union_size = (old_counts | new_counts).total()
    assert diff.likeness == (intersection_size / union_size if union_size else 1)


def generate_version_pairs():
    rng = random.Random(0)
    lines = generate_random_words(rng, 30_000)

    def generate_text():
        return "\n".join(rng.choices([*lines[:40], ""], k=rng.randrange(60)))

    long_pair = "\n".join(lines), "\n".join(["new", *lines[:-2]])
    return [
        long_pair,
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *((generate_text(), generate_text()) for _ in range(200)),
    ]


def test_fingerprint_diff_recovers_exact_paragraph_changes(spark):
    pairs = spark.createDataFrame(generate_version_pairs(), "old string, new string")
    stored_diff_col = subtract_fingerprints(
        fingerprint("old"), fingerprint("new")
    ).alias("stored")
    retried_diff_col = compare_texts("old", "new").alias("retried")
    rows = pairs.select("old", "new", stored_diff_col, retried_diff_col).collect()
    for old, new, stored_diff, retried_diff in rows:
        assert_diff_matches(retried_diff, old, new)
        assert stored_diff == (
            retried_diff if retried_diff.width == DEFAULT_WIDTH else None
        )
    assert rows[0].stored and any(row.stored is None for row in rows)


def test_fingerprints_are_deterministic_and_fixed_size(spark):
    documents = create_documents_df(
        spark, enumerate([None, "", "a\nb", "a\nb", "a\nb\nb", "a\n" * 70_000])
    )
    fingerprints = [
        value
        for _, value in collect_sorted_rows(documents, "doc_id", fingerprint("text"))
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [0, 0, 2, 2, 4, 5]
    assert set(map(len, fingerprints)) == {64 * DEFAULT_WIDTH}


def test_snapshots_are_compared_by_id(spark):
    old, new = ({**dict(enumerate(texts))} for texts in zip(*generate_version_pairs()))
    old[-1], new[-2] = "gone", "come"
    unmatched = [(None, "no id"), (-1, "gone")]
    diff_df = compare_snapshots(
        create_documents_df(spark, [*old.items(), *unmatched]),
        create_documents_df(spark, new.items()),
    )
    rows = diff_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(old | new)
    for row in rows:
        assert_diff_matches(row, old.get(row.doc_id), new.get(row.doc_id))
    assert compare_snapshots(
        create_documents_df(spark, []), create_documents_df(spark, [])
    ).isEmpty()
