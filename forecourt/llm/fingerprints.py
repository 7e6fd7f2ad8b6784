"""Subtractable document fingerprints for paragraph-level change detection.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Subtracting
two fingerprints cancels any number of shared paragraphs, and peeling the residual recovers the
digests that differ. If the difference exceeds the table's capacity, both sketches are rebuilt at a
larger width. See Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?" (SIGCOMM 2011).

A paragraph is a non-blank line with surrounding whitespace stripped. Duplicates are counted and
order is ignored. Null text is treated as empty, and two texts with no paragraphs are considered
identical. There is no limit on text length.
"""

import struct
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from forecourt.llm.common.keyed_rows import filter_by_keys
from forecourt.llm.common.tasks import arrow_schema, iter_tuples
from forecourt.operators.groups import union_all
from forecourt.sources.scratch import materialize

DEFAULT_WIDTH = 8
"""Number of cells in each of the three IBLT rows; enough to decode about a dozen differences."""

_DIFF_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, likeness: double, width: int>"
)


class Sketch:
    """A three-row IBLT. Each cell stores a count and the XORs of its digests and checksums."""

    def __init__(self, counts: list[int], digests: list[int], checksums: list[int]):
        self.counts = counts
        self.digests = digests
        self.checksums = checksums
        self.width = len(counts) // 3

    @classmethod
    def of(cls, digests: Iterable[int], width: int) -> "Sketch":
        """Build a sketch from distinct digests."""
        sketch = cls(*([0] * (3 * width) for _ in range(3)))
        for digest in digests:
            sketch._add(digest, *sketch._locate(digest), 1)
        return sketch

    @classmethod
    def from_text(cls, text: str) -> "Sketch":
        """Deserialize a sketch from the output of ``to_text``."""
        return cls(*map(list, zip(*struct.iter_unpack("<iQI", b64decode(text)))))

    def to_text(self) -> str:
        """Serialize the cells to a Base64 string."""
        values = chain(*zip(self.counts, self.digests, self.checksums))
        return b64encode(struct.pack("<" + "iQI" * len(self.counts), *values)).decode()

    def difference(
        self, newer: "Sketch"
    ) -> tuple[list[int], list[int], float, int] | None:
        """Return the removed digests, added digests, Jaccard similarity and sketch width.

        Return ``None`` if the difference cannot be fully decoded.
        """
        if self.width != newer.width:
            raise ValueError(
                f"Can't subtract tables of widths {self.width} and {newer.width}."
            )
        residual = Sketch(
            [old - new for old, new in zip(self.counts, newer.counts)],
            [old ^ new for old, new in zip(self.digests, newer.digests)],
            [old ^ new for old, new in zip(self.checksums, newer.checksums)],
        )
        removed, added = residual._peel()
        if any(residual.counts) or any(residual.digests) or any(residual.checksums):
            return None
        size = sum(self.counts[: self.width])
        similarity = (
            (size - len(removed)) / (size + len(added)) if size or added else 1.0
        )
        return sorted(removed), sorted(added), similarity, self.width

    def _peel(self) -> tuple[list[int], list[int]]:
        """Decode in place by repeatedly removing digests from pure (single-digest) cells."""
        digests_by_sign = {1: [], -1: []}
        to_visit = list(range(len(self.counts)))
        while to_visit:
            cell = to_visit.pop()
            if (sign := self.counts[cell]) in digests_by_sign:
                digest = self.digests[cell]
                checksum, cells = self._locate(digest)
                if checksum == self.checksums[cell] and cell in cells:
                    digests_by_sign[sign].append(digest)
                    self._add(digest, checksum, cells, -sign)
                    to_visit += cells
        return digests_by_sign[1], digests_by_sign[-1]

    def _locate(self, digest: int) -> tuple[int, tuple[int, int, int]]:
        width = self.width
        checksum, a, b, c = struct.unpack(
            "<4I", xxh3_128_digest(digest.to_bytes(8, "little"))
        )
        return checksum, (a % width, width + b % width, 2 * width + c % width)

    def _add(
        self, digest: int, checksum: int, cells: tuple[int, ...], sign: int
    ) -> None:
        for cell in cells:
            self.counts[cell] += sign
            self.digests[cell] ^= digest
            self.checksums[cell] ^= checksum


def paragraph_digests(text: str | None) -> dict[int, str]:
    """Map 63-bit digests to paragraphs. Each occurrence of a paragraph gets its own digest."""
    paragraph_counts = Counter(filter(None, map(str.strip, (text or "").split("\n"))))
    return {
        xxh3_64_intdigest(f"{occurrence}:{paragraph}".encode()) >> 1: paragraph
        for paragraph, num_occurrences in paragraph_counts.items()
        for occurrence in range(num_occurrences)
    }


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Compute a text's fingerprint as a string of ``64 * width`` characters."""
    return _apply_row_udf(
        lambda value: Sketch.of(paragraph_digests(value), width).to_text(),
        "string",
        text,
    )


def subtract_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two fingerprints of equal width, returning null if the diff is too large to decode.

    The result is a struct of the ``removed`` and ``added`` digests, ``likeness`` (the Jaccard
    similarity of the paragraphs) and the sketch ``width``.
    """

    def subtract(*fingerprints: str | None) -> tuple | None:
        if None in fingerprints:
            return None
        older, newer = map(Sketch.from_text, fingerprints)
        return older.difference(newer)

    return _apply_row_udf(subtract, _DIFF_SCHEMA, old, new)


def compare_texts(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two text columns, doubling the sketch width until decoding succeeds.

    The result has the same schema as ``subtract_fingerprints``.
    """

    def compare(*texts: str | None) -> tuple:
        versions = [paragraph_digests(text) for text in texts]
        for attempt in count():
            older, newer = (
                Sketch.of(digests, width << attempt) for digests in versions
            )
            if diff := older.difference(newer):
                return diff

    return _apply_row_udf(compare, _DIFF_SCHEMA, old, new)


def compare_snapshots(
    old: DataFrame, new: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two corpus snapshots, returning the ``subtract_fingerprints`` fields per ``doc_id``.

    Only fingerprints are shuffled. Documents whose diff fails to decode are retried at four times
    the previous width. A document missing from one snapshot is treated as empty there. Rows with
    null ids can't be joined and are skipped. Rows that share an id are deduplicated by keeping the
    one with the largest text hash. Other columns are ignored, and either snapshot may be empty.
    """
    key = F.col("doc_id").cast("long").alias("key")
    snapshots = [
        df.filter(F.isnotnull("doc_id")).select(key, "text") for df in (old, new)
    ]
    decoded_dfs = []
    while True:
        older, newer = (_fingerprints_by_key(df, width) for df in snapshots)
        joined_df = older.toDF("key", "old").join(
            newer.toDF("key", "new"), "key", "full"
        )
        filled_df = joined_df.fillna(Sketch.of([], width).to_text())
        diff = subtract_fingerprints("old", "new").alias("found")
        diff_df = materialize(filled_df.select("key", diff))
        decoded_dfs.append(diff_df.filter(F.isnotnull("found")))
        failed_df = diff_df.filter(F.isnull("found"))
        if failed_df.isEmpty():
            return union_all(decoded_dfs).select(
                F.col("key").alias("doc_id"), "found.*"
            )
        snapshots, width = [
            filter_by_keys(df, failed_df) for df in snapshots
        ], 4 * width


def _fingerprints_by_key(texts: DataFrame, width: int) -> DataFrame:
    fingerprints = texts.select(
        "key",
        fingerprint("text", width).alias("fingerprint"),
        F.xxhash64("text").alias("hash"),
    )
    return fingerprints.groupBy("key").agg(F.max_by("fingerprint", "hash"))


def _apply_row_udf(
    function: Callable, result_type: str, *columns: Column | str
) -> Column:
    arrow_type = arrow_schema(f"result {result_type}")[0].type

    def run(*arrays: pa.Array) -> pa.Array:
        rows = iter_tuples(pa.table({str(i): array for i, array in enumerate(arrays)}))
        return pa.array([function(*row) for row in rows], arrow_type)

    return F.arrow_udf(run, result_type)(*columns)
