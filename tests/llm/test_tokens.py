"""Tests for token counting and sequence packing against the tokenizer library run on full texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forecourt.llm.common.tokenizing import TextTokenizer, tokenizer_file
from forecourt.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from forecourt.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import collect_sorted_rows

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def load_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    words = generate_random_words(rng, 300)
    random_texts = [
        " ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(150)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, " ".join(words) * 40, "x" * 5000]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_word_and_pre_token_encodings_match_full_text_encoding(name):
    encode, rng = load_encoder(name), random.Random(1)
    tokenizer = TextTokenizer(Tokenizer.from_file(tokenizer_file(name)).to_str())
    characters = map(chr, [*range(0x600), *range(0x1E00, 0x2100)])
    cases = [f"a{c}1{c}! {c} {c}{c}'s" for c in characters]
    fragments = [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "'",
        "s",
        "'ll",
        "A",
        "é",
        "\u0301",
        "7",
        ".",
        "<|endoftext|>",
        "語",
    ]
    cases += ["".join(rng.choices(fragments, k=8)) for _ in range(2000)]
    for text in cases + EDGE_CASE_TEXTS[1:]:
        assert tokenizer.encode(text).tolist() == encode(text)
        assert [
            token_id
            for pre_token in tokenizer.pre_tokens(text)
            for token_id in encode(pre_token)
        ] == encode(text)


@pytest.mark.parametrize(("name", "max_common"), [*zip(VOCABULARIES, (50, 0))])
def test_counts_match_reference_tokenizer_for_every_row(
    spark, as_if_skewed, texts, name, max_common
):
    rows = [*enumerate(texts), (20, texts[20]), (21, "other"), (None, "no id")]
    encode = load_encoder(name)
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_file(name), max_common=max_common
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)


def test_assigns_each_item_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 20) for _ in range(rng.randrange(30))]
        n_sequences = math.ceil(sum(lengths) / 20)
        sizes, costs, remaining = [0] * n_sequences, [0.0] * n_sequences, list(lengths)
        for placement in pack_balanced(lengths, 20, break_even=8):
            assert (
                remaining[placement.item]
                == max(remaining)
                == lengths[placement.item] - placement.start
            )
            if candidate_costs := [
                cost for cost, size in zip(costs, sizes) if size + max(remaining) <= 20
            ]:
                assert (costs[placement.sequence], placement.length) == (
                    min(candidate_costs),
                    max(remaining),
                )
            else:
                assert (sizes[placement.sequence], placement.length) == (
                    min(sizes),
                    20 - min(sizes),
                )
            assert placement.offset == sizes[placement.sequence]
            sizes[placement.sequence] += placement.length
            costs[placement.sequence] += placement.length + placement.length**2 / 8
            remaining[placement.item] -= placement.length
        assert not any(remaining) and max(sizes, default=0) <= 20


def test_packed_sequences_contain_every_token_exactly_once(spark, texts):
    name = VOCABULARIES[1]
    documents_df = create_documents_df(spark, enumerate(texts))
    encode = load_encoder(name)

    def pack(df):
        return pack_documents(
            df, tokenizer_file(name), end_id=1, capacity=100, pool_bytes=30_000
        )

    segments = collect_sorted_rows(pack(documents_df))
    assert collect_sorted_rows(pack(documents_df.repartition(3))) == segments
    rows = assemble_sequences(pack(documents_df), pad_id=70_000, capacity=100).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in rows
    }

    reconstructed = defaultdict(list)
    for doc_id, start, length, _, sequence_id, offset, *_ in segments:
        assert start == len(reconstructed[doc_id])
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    assert reconstructed == {
        doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)
    }
    assert all(
        doc_tokens == len(reconstructed[doc_id])
        for doc_id, _, _, doc_tokens, *_ in segments
    )
    total_tokens = sum(map(len, reconstructed.values()))
    assert total_tokens == sum(row.n_tokens for row in rows) > 0.99 * 100 * len(rows)
    for row in rows:
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert sequences[row.sequence_id][row.n_tokens :] == [70_000] * padding


def test_packs_duplicate_rows_and_null_ids(spark):
    documents_df = create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    segments_df = pack_documents(
        documents_df, tokenizer_file(VOCABULARIES[0]), end_id=2**20
    )
    assert collect_sorted_rows(segments_df, "doc_id", "length", "offset") == [
        (1, 3, 0),
        (1, 3, 3),
        (None, 1, 6),
    ]
    assert {
        np.frombuffer(ids, TOKEN_ID_DTYPE)[-1]
        for (ids,) in collect_sorted_rows(segments_df, "ids")
    } == {2**20}


def test_identical_rows_are_distributed_across_pools(spark):
    documents_df = create_documents_df(spark, [(7, "a b")] * 3000)
    tokenizer_path = tokenizer_file(VOCABULARIES[1])
    segments_df = pack_documents(
        documents_df, tokenizer_path, end_id=1, capacity=30, pool_bytes=1200
    )
    rows_per_pool = Counter(
        sequence_id % 10
        for (sequence_id,) in collect_sorted_rows(segments_df, "sequence_id")
    )
    assert rows_per_pool.total() == 3000 and max(rows_per_pool.values()) < 400


def test_empty_input_returns_no_counts_or_segments(spark):
    documents_df = create_documents_df(spark, [])
    tokenizer_path = tokenizer_file(VOCABULARIES[0])
    assert count_tokens(documents_df, tokenizer_path).isEmpty()
    assert pack_documents(documents_df, tokenizer_path, end_id=1).isEmpty()
