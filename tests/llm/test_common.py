"""Tests for the utilities shared by the operators."""

import itertools
import mmap
import random
import subprocess
import sys
import weakref
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from forecourt.llm.common import graph, keyed_rows
from forecourt.llm.common.blocks import TILE_PAIR, sorted_blocks, tile_pairs
from forecourt.llm.common.tasks import WordCache, release_unused_memory
from forecourt.llm.common.tokenizing import TextTokenizer, tokenizer_file
from forecourt.llm.ngram_shards import Sharding
from forecourt.llm.ngram_vocabulary import token_encoder
from forecourt.llm.text_dedup import LshForestConfig
from forecourt.llm.toxic_features import FeatureExtractor
from tests.llm.support import create_documents_df, compute_component_ids
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("most_words", [0, 100], ids=["shuffled", "broadcast"])
def test_flags_only_matching_keys(spark, as_if_large, monkeypatch, most_words):
    monkeypatch.setattr(keyed_rows, "MAX_BROADCAST_WORDS", most_words)
    matched = [-(2**63), -64, -1, 0, 63, 64, 2**63 - 1]
    unmatched = [-65, -2, 1, 62, 127, 2**40]
    df = spark.createDataFrame([(key,) for key in matched + unmatched], "key long")
    flagged_df = keyed_rows.flag_matching_keys(
        df, df.filter(F.col("key").isin(matched)), "flag"
    )
    assert dict(flagged_df.collect()) == {
        key: key in matched for key in matched + unmatched
    }


def test_labelled_examples_are_deduplicated_and_limited(spark):
    documents = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    labels = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    examples = keyed_rows.sample_labelled_examples(documents, labels, "toxic", 9)
    assert collect_sorted_rows(examples) == [(1, 1, "b"), (2, 0, "")]
    assert (
        keyed_rows.sample_labelled_examples(documents, labels, "toxic", 1).count() == 1
    )


def test_local_components_match_brute_force():
    rng = random.Random(1)
    for num_edges in (0, 1, 30, 300):
        edges = [
            (rng.randrange(-150, 150), rng.randrange(-150, 150))
            for _ in range(num_edges)
        ]
        nodes, roots = graph.find_local_components(
            *np.array(edges, np.int64).reshape(-1, 2).T
        )
        assert dict(zip(nodes, roots)) == compute_component_ids(
            set(itertools.chain(*edges)), edges
        )


@pytest.mark.parametrize("links_per_task", [0, 100], ids=["by batch", "by partition"])
def test_clusters_match_across_contraction_strategies(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    edges = spark.createDataFrame(
        [(3, 2), (2, 1), (1, 2), (9, 8), (5, 5)], "a long, b long"
    )
    assert collect_sorted_rows(graph.clusters_of(edges)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (8, 8),
        (9, 8),
    ]


def test_small_graph_is_contracted_per_partition_then_merged(spark, monkeypatch):
    spy = Mock(wraps=graph.connected_components)
    monkeypatch.setattr(graph, "connected_components", spy)
    chain = spark.range(4, numPartitions=2).select("id", F.col("id") + 1)
    assert collect_sorted_rows(graph.clusters_of(chain)) == [
        (key, 0) for key in range(5)
    ]
    assert collect_sorted_rows(spy.call_args.args[0]) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_blocks_overlap_and_stay_bounded_when_sort_keys_tie(spark, as_if_large):
    df = spark.range(50).toDF("key")
    blocks = sorted_blocks(
        df.withColumn("tie", F.lit(0)), ["tie"], df, size=8, overlap=3
    )
    keys_by_block = dict(
        blocks.groupBy("block").agg(F.sort_array(F.collect_list("key"))).collect()
    )
    assert keys_by_block == {
        block: list(range(50))[8 * block :][:11] for block in range(7)
    }


def test_tiles_cover_each_pair_once_except_core_to_core_pairs(spark):
    members = [(key, key // 40, key % 40 >= 9 or key >= 80) for key in range(100)]
    tiles = tile_pairs(
        spark.createDataFrame(members, "key long, cluster long, is_core boolean"), 4
    )
    pair_counts = Counter()
    groups = tiles.groupBy(*TILE_PAIR).agg(F.collect_list(F.struct("key", "tile")))
    for _, tile_a, tile_b, rows in groups.collect():
        pairs = itertools.combinations(sorted(rows), 2)
        pair_counts.update(
            (a.key, b.key) for a, b in pairs if {a.tile, b.tile} == {tile_a, tile_b}
        )
    pairs = itertools.combinations(members, 2)
    assert pair_counts == Counter(
        (a[0], b[0]) for a, b in pairs if a[1] == b[1] and not (a[2] and b[2])
    )


def test_task_code_unpickles_without_library_installed():
    script = "import pickle, sys; sys.modules['forecourt'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        [token_encoder, TextTokenizer, Sharding, FeatureExtractor, LshForestConfig()]
    )
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_releases_fragmented_heap_memory_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    live_arrays = [np.ones(8000) for _ in range(2001)][::100]
    rss_before = get_rss_bytes()
    release_unused_memory()
    assert rss_before - get_rss_bytes() > 2**26 and all(
        array.all() for array in live_arrays
    )


def test_unreferenced_tokenizer_is_freed_immediately():
    tokenizer = TextTokenizer(
        Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    assert len(tokenizer.encode("some words")) == 2
    tokenizer_ref = weakref.ref(tokenizer)
    del tokenizer
    assert tokenizer_ref() is None


def test_full_cache_retains_earliest_words():
    cache = WordCache(str.upper, capacity=8)
    words = [f"w{number}" for number in range(100)] + ["long" * 50]
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert len(cache) <= 8 and "w0" in cache and words[-1] not in cache
