"""Versioned output folders whose Parquet tables are published together atomically.

Parquet has no transactions, so data is never overwritten. Each write goes to a new folder,
``<layer>/<table>/<part>``, and publishing adds a small manifest to ``<layer>/_versions`` that lists
the parts of every table. A job that stops before publishing leaves only unreferenced parts.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.errors import MissingTable, NotAppendOnly, StaleLayer
from forecourt.operators.concurrency import run_concurrently
from forecourt.operators.sizes import estimated_bytes, fits_broadcast
from forecourt.sources.arrivals import FILES_PER_BATCH, create_file_stream_reader
from forecourt.sources.files import Folder, literal_path
from forecourt.sources.scratch import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)

MAX_SMALL_PARTS = 32
"""Maximum number of parts in a small table before the next append compacts them."""

MAX_PATCHES = 8
"""Maximum number of patches merged on read before the next upsert compacts them."""

MAX_PATCHED_SHARE = 0.25
"""Patch-to-base size ratio above which compaction rewrites the table, not just its patches."""

COMPRESSION = "zstd"
"""Default codec, unless the session sets one. All versions are retained, so storage accumulates."""


@dataclass
class TableManifest:
    """A table's schema and data folders. Rows in ``patches`` replace older rows by ``key``.

    If the table has been compacted, its first part holds the rows of the parts in ``compacted``.
    """

    schema: dict[str, Any]
    parts: list[str]
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    compacted: list[str] = field(default_factory=list)

    @property
    def history(self) -> list[str]:
        """The parts the rows were originally written to, oldest first."""
        return self.compacted + self.parts[1:] if self.compacted else self.parts


class Layer(Mapping[str, DataFrame]):
    """A folder's latest published tables, keyed by name. Modify them inside a ``transaction``::

        with layer.transaction():
            layer.replace("colors", colors)
            layer.append("sales", new_sales)

    The folder is created on the first write. If ``path`` is omitted, a new path in the cluster's
    shared folder is used. Only one job may write to a layer at a time, but its threads may write
    different tables concurrently.

    ``marks`` holds a job's progress markers, such as the last batch applied. They are published
    atomically with the tables, so they are always consistent with the stored data.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, known_version: int = 0
    ):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._open_transactions = 0

        # Versions are contiguous, so probing forward from a known one avoids a full listing.
        while known_version and self._versions.has(_version_file(known_version + 1)):
            known_version += 1
        version_file = _version_file(known_version) if known_version else None
        self._open(version_file or self._versions.last_name("*.json"))

    def __getitem__(self, name: str) -> DataFrame:
        manifest = self.listing(name)
        df = self._read(name, manifest.parts)
        return (
            _upsert_rows(df, self._merged_patches(name), manifest.key)
            if manifest.patches
            else df
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def reopen(self) -> Layer:
        """Return a new ``Layer`` at the latest published version."""
        return Layer(self.spark, self.path, self.version)

    def as_of(self, version: int) -> Layer:
        """Return a snapshot of the layer at an earlier version, for time-travel reads."""
        snapshot = self.reopen()
        snapshot._open(_version_file(version))
        return snapshot

    def child(self, name: str) -> Layer:
        """Open the independently versioned layer in a subfolder."""
        return Layer(self.spark, f"{self.path}/{name}")

    def listing(self, name: str) -> TableManifest:
        """Return a table's manifest. Raises ``MissingTable`` if the table does not exist."""
        if name not in self:
            raise MissingTable(f"{self.path} has no table {name}.")
        return self._tables[name]

    def schema(self, name: str) -> StructType:
        """Return a table's schema, with all fields nullable."""
        return StructType.fromJson(self.listing(name).schema).toNullable()

    def revision(self, name: str) -> str:
        """Return a token that changes whenever rows are written to the table."""
        manifest = self.listing(name)
        return "+".join(manifest.history[-1:] + manifest.patches[-1:])

    def appended_since(self, name: str, revision: str | None) -> DataFrame:
        """Return the rows appended since ``revision``, or all rows after a non-append change."""
        manifest = self.listing(name)
        if manifest.patches or revision not in manifest.history:
            return self[name]
        return self._read(
            name, manifest.history[manifest.history.index(revision) + 1 :]
        )

    def stream(
        self,
        name: str,
        after: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Stream the table's published rows. Rows appended later are picked up on restart.

        When resuming a stream, pass the last seen ``revision`` as ``after``. Raises
        ``NotAppendOnly`` if rows have been replaced.
        """
        manifest = self.listing(name)
        if manifest.patches or (after and after not in manifest.history):
            raise NotAppendOnly(f"Rows of {name} in {self.path} have been replaced.")
        pattern = f"{literal_path(f'{self.path}/{name}')}/{{{','.join(manifest.history) or '-'}}}"
        return create_file_stream_reader(
            self.spark, self.schema(name), files_per_batch
        ).parquet(pattern)

    @contextmanager
    def transaction(self, **marks: Any) -> Iterator[None]:
        """Publish the block's changes and ``marks`` atomically, or roll back on failure.

        A nested transaction is published with the outermost one. Scratch tables created in the
        block are deleted on exit, so results must be read from the layer.
        """
        savepoint = deepcopy((self.version, self._tables, self.marks))
        self._open_transactions += 1
        try:
            with scratch_scope():
                yield
            self.marks.update(marks)
            if self._open_transactions == 1:
                self.publish()
        except BaseException:
            self.version, self._tables, self.marks = savepoint
            raise
        finally:
            self._open_transactions -= 1

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._tables.setdefault(name, TableManifest(schema.jsonValue(), []))

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        part = self._write(name, rows, partition_by)
        self._tables[name] = TableManifest(rows.schema.jsonValue(), [part])
        return self[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        run_concurrently(
            *(partial(self.replace, name, df) for name, df in tables.items())
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the written rows."""
        self.declare(name, rows.schema)
        if len(self._tables[name].parts) >= MAX_SMALL_PARTS and fits_broadcast(
            self[name]
        ):
            self._compact(name)
        part = self._write(name, rows.to(self.schema(name)))
        self._tables[name].parts.append(part)
        return self._read(name, [part])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows``, replacing any stored row with the same non-null ``key``.

        The rows are written as a merge-on-read patch. The base table is rewritten only once the
        patches are large relative to it.
        """
        if name not in self:
            self.replace(name, rows)
            return
        manifest = self._tables[name]
        manifest.patches.append(self._write(name, rows.to(self.schema(name))))
        manifest.key = list(key)
        if len(manifest.patches) > MAX_PATCHES:
            base_df, patches_df = (
                self._read(name, parts) for parts in (manifest.parts, manifest.patches)
            )
            if estimated_bytes(patches_df) > MAX_PATCHED_SHARE * estimated_bytes(
                base_df
            ):
                self._compact(name)
            else:
                manifest.patches = [self._write(name, self._merged_patches(name))]

    def drop(self, name: str) -> None:
        """Drop the table from the next version, retaining its files for readers of older ones."""
        self._tables.pop(name, None)

    def compact(self) -> None:
        """Compact and publish every table that appends or upserts have split across folders."""
        fragmented = [
            name
            for name, manifest in self._tables.items()
            if len(manifest.parts + manifest.patches) > 1
        ]
        if fragmented:
            with self.transaction():
                run_concurrently(*(partial(self._compact, name) for name in fragmented))

    def publish(self, **marks: Any) -> None:
        """Atomically make all changes visible to readers. Called when a transaction commits."""
        self.marks.update(marks)
        version = self.version + 1
        tables = {name: asdict(manifest) for name, manifest in self._tables.items()}
        metadata_json = json.dumps(
            {"version": version, "tables": tables, "marks": self.marks}
        )
        try:
            self._versions.create_text(_version_file(version), metadata_json)
        except FileExistsError as exc:
            raise StaleLayer(
                f"Another job published version {version} of {self.path}."
            ) from exc
        self.version = version
        logger.info(
            "Published version %d of %s: %s",
            version,
            self.path,
            ", ".join(sorted(tables)),
        )

    def _open(self, version_file: str | None) -> None:
        metadata = (
            json.loads(self._versions.read_text(version_file)) if version_file else {}
        )
        self.version: int = metadata.get("version", 0)
        self.marks: dict[str, Any] = metadata.get("marks", {})
        self._tables = {
            name: TableManifest(**manifest)
            for name, manifest in metadata.get("tables", {}).items()
        }

    def _compact(self, name: str) -> None:
        old_manifest = self._tables[name]
        self.replace(name, self[name])
        if not old_manifest.patches:
            self._tables[name].compacted = old_manifest.history

    def _merged_patches(self, name: str) -> DataFrame:
        manifest = self._tables[name]
        patches = (self._read(name, [patch]) for patch in manifest.patches)
        return reduce(partial(_upsert_rows, key=manifest.key), patches)

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        if not parts:
            # limit(0) tells the optimizer the relation is empty, so Spark runs no tasks to read it.
            return self.spark.createDataFrame([], self.schema(name)).limit(0)
        part_paths = [literal_path(f"{self.path}/{name}/{part}") for part in parts]
        return self.spark.read.schema(self.schema(name)).parquet(*part_paths)

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        part = f"v{self.version + 1}-{uuid4().hex}"
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or COMPRESSION
        )
        rows.write.parquet(
            f"{self.path}/{name}/{part}",
            partitionBy=list(partition_by) or None,
            compression=codec,
        )
        return part


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


def _upsert_rows(older: DataFrame, newer: DataFrame, key: list[str]) -> DataFrame:
    return older.join(newer, key, "left_anti").select(older.columns).unionByName(newer)
