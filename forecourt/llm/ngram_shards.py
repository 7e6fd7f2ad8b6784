"""Hash, shard and serialize n-grams for shuffling.

An n-gram is a row of 64-bit token ids and is looked up by a 64-bit hash of those ids. Each shuffled
row holds all data for one shard from a batch of documents, and stores each long id only once.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from forecourt.llm.ngram_vocabulary import END, SHORT_IDS, START, token_encoder

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Sharding:
    """Partitioning scheme that shards n-grams by their context.

    The last context token determines the group, and the token before it determines the part within
    that group. N-grams with the same context therefore share a shard, and their backoff bigrams
    share a group. Only groups with very frequent tokens have multiple parts. The shard id is
    ``group + groups * part``.
    """

    order: int
    common: np.ndarray
    """Hashes of the frequent tokens that are assigned short ids."""
    parts: np.ndarray
    """The number of parts in each group."""

    @property
    def groups(self) -> int:
        """The number of groups."""
        return len(self.parts)

    def read(
        self, rows: Iterator[tuple]
    ) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Convert ``(key, model, text)`` rows into ``(model, shard, keys, ngrams)`` batches.

        One n-gram is emitted per token, including the end-of-text token. Each key's n-grams stay
        contiguous within a batch.
        """
        encode = token_encoder(self.common.tolist())
        start_padding = np.full(self.order - 1, START, np.uint64).tobytes()
        end_marker = np.array(END, np.uint64).tobytes()
        docs_by_model, num_tokens = defaultdict(list), 0
        for key, model, text in rows:
            ids = start_padding + encode(text) + end_marker
            docs_by_model[model].append((key, ids))
            num_tokens += len(ids) // 8
            if num_tokens >= _TOKENS_PER_BATCH:
                yield from self._deal(docs_by_model)
                docs_by_model, num_tokens = defaultdict(list), 0
        yield from self._deal(docs_by_model)

    def _deal(
        self, docs_by_model: dict[str, list[tuple[int, bytes]]]
    ) -> Iterator[tuple]:
        for model, documents in docs_by_model.items():
            keys, texts = zip(*documents)
            tokens = np.frombuffer(b"".join(texts), np.uint64)
            doc_keys = np.repeat(
                np.array(keys, np.int64), [len(ids) // 8 for ids in texts]
            )
            ngram_ends = np.flatnonzero(tokens != START)
            shards = assign_token_groups(tokens[ngram_ends - 1], self.groups)
            if self.order > 2:
                shards += self.groups * (
                    tokens[ngram_ends - 2].view(np.int64) % self.parts[shards]
                )
            for shard, indices in iter_shard_indices(shards):
                ngrams = tokens[
                    ngram_ends[indices] + np.arange(1 - self.order, 1)[:, None]
                ].T
                yield model, shard, doc_keys[ngram_ends[indices]], ngrams


def assign_token_groups(tokens: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the group id of each token. ``START`` and ``END`` map to the same group."""
    return (np.maximum(tokens, END) % num_groups).astype(np.int64)


def iter_shard_indices(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id and the indices where it occurs, in ascending order."""
    sort_order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max())), kind="stable"
    )
    for indices in np.split(sort_order, run_starts(shards[sort_order])[1:]):
        yield int(shards[indices[0]]), indices


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of token ids."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for tokens in ngrams.T:
        hashes *= _GOLDEN_RATIO_64
        hashes += tokens
    return hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted by hash, and their summed counts."""
    hashes = hash_ngrams(ngrams)
    sort_order = np.argsort(hashes)
    starts = run_starts(hashes[sort_order])
    return ngrams[sort_order[starts]], np.add.reduceat(counts[sort_order], starts)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, encoding each used byte plane separately."""
    values = values.astype("<u8")
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    encoder = zlib.compressobj(1, wbits=-15, strategy=zlib.Z_RLE)
    planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    blocks = [
        encoder.compress(plane.tobytes()) + encoder.flush(zlib.Z_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, encoder.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` as unsigned integers."""
    planes = np.frombuffer(zlib.decompress(packed[1:], wbits=-15), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(planes):
        values[:, i] = plane
    return values.view("<u8").ravel()


def pack_ngrams(ngrams: np.ndarray) -> bytes:
    """Compress n-grams, dictionary-encoding long ids. Index 0 denotes the next new entry."""
    codes = ngrams.T.flatten()
    is_long = codes >= SHORT_IDS.stop
    indices, tokens = pd.factorize(codes[is_long])
    is_new = np.diff(np.maximum.accumulate(indices), prepend=-1) > 0
    codes[is_long] = SHORT_IDS.stop + np.where(is_new, 0, indices + 1)
    header = np.array([ngrams.shape[1], len(tokens)], "<u4").tobytes()
    return header + tokens.astype("<u8").tobytes() + pack(codes)


def unpack_grams(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_ngrams``."""
    order, dictionary_size = np.frombuffer(packed, "<u4", 2).tolist()
    tokens = np.frombuffer(packed, "<u8", dictionary_size, offset=8)
    codes = unpack(packed[8 + tokens.nbytes :])
    is_long = codes >= SHORT_IDS.stop
    indices = codes[is_long].view(np.int64) - SHORT_IDS.stop - 1
    indices[indices < 0] = np.arange(dictionary_size)
    codes[is_long] = tokens[indices]
    return codes.reshape(order, -1).T


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and ``pack`` values. More compact when they mostly increase in small steps."""
    return pack(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack_deltas(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_deltas`` as unsigned integers."""
    return np.cumsum(unpack(packed))


def pack_signed(values: np.ndarray) -> bytes:
    """Zigzag-encode and ``pack`` values. More compact for signed values near zero."""
    return pack((values << 1) ^ (values >> 63))


def unpack_signed(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_signed``."""
    codes = unpack(packed)
    return (codes >> 1).view(np.int64) ^ -(codes & 1).view(np.int64)
