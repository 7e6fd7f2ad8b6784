"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

import itertools
import random
import re
from unittest.mock import Mock

import numpy as np

from forecourt.llm import text_dedup, text_links
from forecourt.llm.shingles import hash_multipliers, min_hashes, shingle_set
from forecourt.llm.text_dedup import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
    prefix_neighbours,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    compute_component_ids,
)
from tests.support import collect_sorted_rows


def shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def deduplicate_brute_force(texts):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    pairs = itertools.combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 175 * len(left & right) >= 75 * (len(left) + len(right))
    ]
    component_ids = compute_component_ids(shingle_sets, edges)
    return [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def test_components_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def make_words(count):
        return generate_random_words(rng, count)

    def mutate_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            make_words(1)[0] if position in positions else word
            for position, word in enumerate(words)
        ]

    original = make_words(120)
    passage = make_words(60)
    window_source = make_words(400)
    long_doc = make_words(30_000)
    documents = [original] * 20 + [
        mutate_words(original, rng.randrange(6)) for _ in range(120)
    ]
    documents += [passage + make_words(rng.randrange(4, 60)) for _ in range(120)]
    documents += [window_source[start : start + 100] for start in range(0, 300, 12)]
    documents += [
        long_doc,
        mutate_words(long_doc, 50),
        long_doc[:15_000] + make_words(15_000),
    ]
    for n_extra in (25, 26) * 20:
        # With 75 shared shingles, 25 extra exactly meet the Jaccard threshold; 26 fall just below.
        documents += [
            shared_words := make_words(79),
            shared_words + make_words(n_extra),
        ]
    texts = [
        *map(" ".join, documents),
        *EDGE_CASE_TEXTS * 2,
        "One",
        "É b",
        "é b",
        "b é",
        "é\u00a0b",
    ]
    rng.shuffle(texts)

    config = LshForestConfig(neighbours=4, block_rows=512, tile_documents=12)
    result_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), config
    )
    assert collect_sorted_rows(result_df) == deduplicate_brute_force(texts)


def test_documents_sharing_a_passage_are_compared_only_with_anchor(spark, monkeypatch):
    rng = random.Random(3)
    passage = generate_random_words(rng, 100)
    texts = [
        [*passage, f"page{n}", *generate_random_words(rng, 10 + n // 20)]
        for n in range(400)
    ]
    texts = list(map(" ".join, texts))
    # The pivot is the longest document, which has no near-duplicates.
    rows = [(n, 0, n, text.encode()) for n, text in enumerate(texts)]
    members_df = spark.createDataFrame(
        rows, "key long, cluster long, support long, text binary"
    )
    monkeypatch.setattr(
        text_links, "tile_pairs", spy := Mock(wraps=text_links.tile_pairs)
    )

    edges = collect_sorted_rows(
        text_links.verify_links(
            members_df, text_links.SimilarityConfig(tile_documents=50)
        )
    )
    assert collect_sorted_rows(spy.call_args.args[0].filter("NOT is_core"), "key") == [
        (0,)
    ]
    expected = {
        doc_id: component_id
        for doc_id, _, component_id, _ in deduplicate_brute_force(texts)
    }
    assert compute_component_ids(range(400), edges) == expected


def test_finds_short_near_duplicates_among_many_documents_sharing_a_passage(spark):
    rng, pairs, distractors = random.Random(5), [], []
    for _ in range(8):
        passage = generate_random_words(rng, 104)
        pairs += [passage + generate_random_words(rng, 16) for _ in range(2)]
        distractors += [passage + generate_random_words(rng, 80) for _ in range(1000)]
    documents_df = create_documents_df(
        spark, enumerate(map(" ".join, pairs + distractors))
    )
    result_df = find_near_duplicates(
        documents_df, LshForestConfig(neighbours=2, max_depth=4, trees=60)
    )
    duplicates = collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    )
    assert duplicates == [(n + 1, n) for n in range(0, len(pairs), 2)]


def test_edge_detection_and_contraction_do_not_chain_python_workers_in_one_task(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        text_dedup, "clusters_of", spy := Mock(wraps=text_dedup.clusters_of)
    )
    text = " ".join(generate_random_words(random.Random(6), 50))
    result_df = find_near_duplicates(
        create_documents_df(spark, [(1, text), (2, f"{text} more")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [(1, 1), (2, 1)]
    for call in spy.call_args_list:
        call.args[0].explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "InArrow" not in plans


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "c"),
        (None, "A  B"),
        (None, "d"),
        (9, "c"),
        (2, None),
        (3, None),
    ]
    documents_df = create_documents_df(spark, rows)
    assert collect_sorted_rows(
        find_near_duplicates(documents_df), "doc_id", "component_id", "kept"
    ) == [
        (2, 2, True),
        (3, 3, True),
        *[(5, 5, True)] * 3,
        (9, 5, False),
        (None, 5, False),
        (None, None, True),
    ]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, None),
        (3, None),
        (5, "a b"),
        (5, "c"),
        (None, "d"),
    ]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_dense_regions_use_longer_prefixes_than_sparse_regions():
    dense_signatures = [
        [0, 1, 1, 1],
        [0, 1, 1, 2],
        [0, 1, 1, 3],
        [0, 1, 2, 1],
        [0, 1, 2, 2],
        [0, 1, 2, 3],
    ]
    signatures = np.array([*dense_signatures, [0, 5, 1, 1], [0, 5, 9, 9], [1, 5, 9, 9]])
    pairs = set(
        zip(*prefix_neighbours(signatures, LshForestConfig(min_depth=1, neighbours=2)))
    )
    assert pairs == {(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5), (6, 7)}


def test_minhash_match_rate_estimates_jaccard_similarity():
    rng = random.Random(1)
    multipliers = hash_multipliers(240)
    match_rates = []
    for _ in range(300):
        words = generate_random_words(rng, 104)
        shingle_sets = (
            shingle_set(" ".join(words[:count]).encode(), 5) for count in (79, 104)
        )
        match_rates.append(
            np.equal(
                *(
                    min_hashes(doc_shingles, multipliers)
                    for doc_shingles in shingle_sets
                )
            ).mean()
        )
    assert abs(np.mean(match_rates) - 0.75) < 0.006
    assert np.std(match_rates) < 1.15 * (0.75 * 0.25 / 240) ** 0.5
