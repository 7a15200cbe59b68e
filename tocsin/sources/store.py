"""Versioned Parquet tables with atomic overwrite, append and upsert on any file system.

Each write goes to a new directory and becomes visible only once its commit marker exists::

    location/
        _commits/00000001.full.9f2c51d0           empty commit marker
        _commits/00000002.part.07be44a1.batch-1
        00000001.full.9f2c51d0/                   data
        00000002.part.07be44a1.batch-1/

Readers see the latest snapshot (``full``) and the deltas (``part``) committed after it. A failed
write therefore leaves the table intact, and the load id in a marker makes retries idempotent.
Cleanup of data directories that :meth:`StoredTable.folders` no longer lists is left to the owner's
retention policy. Concurrent writers to the same location are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.sources.filesystem import Location, join_path

_COMMITS = "_commits"
_METADATA_FILE = "_table.json"
_FULL, _PART = "full", "part"
_PARTITION = "_partition"


class _Version(NamedTuple):
    number: str
    kind: str
    token: str
    load_id: str = ""

    @property
    def name(self) -> str:
        return ".".join(self).rstrip(".")


class VersionedFolder:
    """A location's commit log as of instantiation, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        markers = Location(spark, join_path(location, _COMMITS)).names()
        self._versions = [_Version(*marker.split(".")) for marker in markers]

    def live_paths(self) -> list[str]:
        """Return the paths of the latest snapshot and subsequent deltas, oldest first."""
        snapshot_indices = [
            i for i, version in enumerate(self._versions) if version.kind == _FULL
        ]
        live_versions = self._versions[max(snapshot_indices, default=0) :]
        return [join_path(self._location, version.name) for version in live_versions]

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` is non-empty and has already been committed."""
        return bool(load_id) and any(
            version.load_id == load_id for version in self._versions
        )

    @contextmanager
    def new_version(self, *, full: bool = True, load_id: str = "") -> Iterator[str]:
        """Yield the output path for a new version, and commit it if the block succeeds."""
        if not all(
            char.isascii() and (char.isalnum() or char in "-_") for char in load_id
        ):
            raise ValueError(
                f"A load id holds only letters, digits, '-' and '_': {load_id!r}"
            )
        number = int(self._versions[-1].number) + 1 if self._versions else 1
        version = _Version(
            f"{number:08d}", _FULL if full else _PART, uuid.uuid4().hex[:8], load_id
        )
        yield join_path(self._location, version.name)
        Location(
            self._spark, join_path(self._location, _COMMITS, version.name)
        ).create()
        self._versions.append(version)


class StoredTable:
    """A table in a :class:`VersionedFolder`. Writes with a committed ``load_id`` are skipped."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._folder = VersionedFolder(spark, location)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._folder.live_paths())

    def folders(self) -> list[str]:
        """Return the directories that contain the table's current data."""
        base_path, *delta_paths = self._folder.live_paths()
        return [*self._partitions(base_path).values(), *delta_paths]

    def notes(self) -> list[Mapping[str, str]]:
        """Return the user metadata (``note``) of each live version, oldest first."""
        return [
            self._description(path).get("note", {})
            for path in self._folder.live_paths()
        ]

    def read(self, *, last_writes: int | None = None) -> DataFrame:
        """Read the whole table, or only its most recent ``last_writes`` appends."""
        paths = self._folder.live_paths()[-last_writes if last_writes else 0 :]
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self._location}")
        return self._read(list(self._partitions(paths[0]).values()), paths[1:])

    def declare(self, schema: StructType) -> None:
        """Create an empty append-only table if none exists, so it is readable before any load."""
        if not self.exists():
            with self._folder.new_version() as path:
                self._describe(path, schema)

    def replace(self, rows: DataFrame, load_id: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, full=True, load_id=load_id)

    def append(self, rows: DataFrame, load_id: str = "") -> None:
        """Append ``rows`` to a table that has no merge keys."""
        self._write(rows, full=False, load_id=load_id)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        partition: Column | None = None,
        max_pending: int = 32,
        replace_all: bool = False,
        note: Mapping[str, str] | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique on ``keys``, using null-safe key matching.

        ``rows`` are written as a delta and merged on read. Once ``max_pending`` deltas have
        accumulated, the next upsert compacts them into a new snapshot. If ``partition`` is given,
        compaction reads and rewrites only the changed partitions; it must be a non-null integer
        expression that never changes for a key. ``replace_all`` overwrites the table instead.

        ``note`` is stored as user metadata. Compaction keeps entries common to all merged notes.
        """
        live_paths = [] if replace_all else self._folder.live_paths()
        should_compact = len(live_paths) > max_pending
        unchanged_partitions = {}
        note = dict(note or {})
        if should_compact:
            base_partitions = self._partitions(live_paths[0])
            if partition is not None and "" not in base_partitions:
                changes_df = (
                    self._read([], live_paths[1:]).unionByName(rows).select(partition)
                )
                changed_partitions = {
                    str(value) for (value,) in changes_df.distinct().collect()
                }
                unchanged_partitions = {
                    name: base_partitions.pop(name)
                    for name in base_partitions.keys() - changed_partitions
                }
            rows = _upsert_rows(
                self._read(list(base_partitions.values()), live_paths[1:]), rows, keys
            )
            for previous_note in self.notes():
                note = dict(note.items() & previous_note.items())
        is_snapshot = should_compact or not live_paths
        with self._folder.new_version(full=is_snapshot) as path:
            properties = {"keys": list(keys), "note": note}
            if is_snapshot and partition is not None:
                partition_paths = unchanged_partitions | self._write_partitions(
                    rows, partition, path
                )
                prefix = join_path(self._location, "")
                properties["partitions"] = {
                    name: p.removeprefix(prefix) for name, p in partition_paths.items()
                }
            else:
                rows.write.parquet(path)
            self._describe(path, rows.schema, **properties)

    def _read(self, base_paths: Sequence[str], delta_paths: Sequence[str]) -> DataFrame:
        metadata = self._description(self._folder.live_paths()[-1])
        keys = metadata["keys"]
        reader = self._spark.read.schema(StructType.fromJson(metadata["schema"]))
        if not keys or not delta_paths:
            return reader.parquet(*base_paths, *delta_paths)
        # Directory names start with the version number, so descending path order is newest first.
        dedup_window = Window.partitionBy(*keys).orderBy(F.desc("_path"))
        updates_df = (
            reader.parquet(*delta_paths)
            .withColumn("_path", F.col("_metadata.file_path"))
            .withColumn("_age", F.row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_path", "_age")
        )
        return _upsert_rows(reader.parquet(*base_paths), updates_df, keys)

    def _write(self, rows: DataFrame, *, full: bool, load_id: str) -> None:
        if self._folder.has_load(load_id):
            return
        with self._folder.new_version(full=full, load_id=load_id) as path:
            rows.write.parquet(path)
            self._describe(path, rows.schema)

    def _write_partitions(
        self, rows: DataFrame, partition: Column, path: str
    ) -> dict[str, str]:
        partitioned_df = rows.withColumn(_PARTITION, partition).hint(
            "rebalance", _PARTITION
        )
        partitioned_df.write.parquet(path, partitionBy=_PARTITION)
        partition_dirs = [
            name for name in Location(self._spark, path).names() if "=" in name
        ]
        return {
            name.partition("=")[2]: join_path(path, name) for name in partition_dirs
        }

    def _partitions(self, path: str) -> dict[str, str]:
        """Map each partition of a version to its path, which may be under an older version."""
        partitions = self._description(path).get("partitions")
        if partitions is None:
            return {"": path}
        return {
            name: join_path(self._location, rel_path)
            for name, rel_path in partitions.items()
        }

    def _describe(self, path: str, schema: StructType, **properties: object) -> None:
        metadata_json = json.dumps(
            {"schema": schema.jsonValue(), "keys": [], **properties}
        )
        Location(self._spark, join_path(path, _METADATA_FILE)).create(metadata_json)

    def _description(self, path: str) -> dict:
        return json.loads(
            Location(self._spark, join_path(path, _METADATA_FILE)).read_text()
        )


def replace_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, location)
    table.replace(rows)
    return table.read()


def read_stored(spark: SparkSession, location: str) -> DataFrame:
    """Read a versioned table, falling back to plain Parquet files."""
    table = StoredTable(spark, location)
    return table.read() if table.exists() else spark.read.parquet(location)


def _upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updates plus the unmatched target rows, using null-safe key matching."""
    update_keys_df = updates_df.select(
        [F.col(key).alias(f"_newer_{key}") for key in keys]
    )
    join_conditions = [F.equal_null(key, f"_newer_{key}") for key in keys]
    return target_df.join(update_keys_df, join_conditions, "left_anti").unionByName(
        updates_df
    )
