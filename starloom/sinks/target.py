"""A folder of Parquet tables with atomic multi-table commits.

Data is append-only and written as *segments*: ``<table>/segment=<id>/``. A *release* is a small JSON
manifest that lists the segments of every table, and readers use the latest release. A writer prepares
a *draft* and publishes it by creating the next manifest, so a failure before that point has no effect
on readers.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from starloom.errors import PublishConflictError
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import create_local_table
from starloom.storage import Folder

# A DataFrame to write, or a callable that builds one and is skipped if the write has already completed.
Rows = DataFrame | Callable[[], DataFrame]

_RELEASES = "_releases"
_DRAFTS = "_drafts"
_STAGED = "staged"


@dataclass(frozen=True)
class StoredTable:
    """A table's segments and their row counts. Columns added after a segment was written read as null.

    ``withdrawn`` lists the files in each segment that have been superseded and are excluded from reads.
    """

    folder: str
    schema: dict
    segments: dict[str, int]
    partition_by: list[str]
    withdrawn: dict[str, list[str]] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(self.segments.values())

    def extended(self, appended: "StoredTable") -> "StoredTable":
        if not self.rows:
            return appended
        existing_names = {column["name"] for column in self.schema["fields"]}
        new_columns = [
            column
            for column in appended.schema["fields"]
            if column["name"] not in existing_names
        ]
        schema = {**self.schema, "fields": self.schema["fields"] + new_columns}
        return replace(self, schema=schema, segments=self.segments | appended.segments)


@dataclass(frozen=True)
class Release:
    """A published snapshot of a target. Release 0 is the initial empty state.

    ``applied`` maps each load ID to the last sequence number it published.
    """

    target: "Target"
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    applied: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        return self.target.scan(self.tables[name])

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name].schema)

    def row_count(self, name: str) -> int:
        return self.tables[name].rows if name in self.tables else 0

    def includes(self, load_id: str | None, sequence: int = 0) -> bool:
        return self.applied.get(load_id, -1) >= sequence


class Target:
    """The root folder of the tables. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._releases = Folder(spark, f"{self.root}/{_RELEASES}")
        self._last_seen = 0
        # Maps each segment folder created by this instance to the release number it was written for.
        self.written: dict[str, int] = {}

    def release_numbers(self) -> list[int]:
        return sorted(
            int(name[:-5])
            for name in self._releases.names()
            if re.fullmatch(r"\d+\.json", name)
        )

    def release(self, number: int) -> Release:
        if number == 0:
            return Release(self)
        manifest = self._releases.read_json(_release_file(number))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["applied"], manifest["notes"])

    def current(self) -> Release:
        # Release numbers are contiguous, so a long-running writer need not list the folder again.
        number = self._last_seen or max(self.release_numbers(), default=0)
        while self._releases.exists(_release_file(number + 1)):
            number += 1
        self._last_seen = number
        return self.release(number)

    def begin(self, load_id: str | None = None, sequence: int = 0) -> "Draft":
        """Start a draft of the next release, or resume the unfinished draft with the same ``load_id``."""
        return Draft(self.current(), load_id, sequence)

    def scan(self, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema).toNullable()
        if not table.segments:
            return create_local_table(self.spark, [], schema)
        base_path = f"{self.root}/{table.folder}"
        paths = [f"{base_path}/segment={segment}" for segment in table.segments]
        if not table.partition_by:
            df = self.spark.read.schema(schema).parquet(*paths)
            withdrawn_files = [
                name
                for segment in table.segments
                for name in table.withdrawn.get(segment, ())
            ]
            return (
                df.filter(~col("_metadata.file_name").isin(withdrawn_files))
                if withdrawn_files
                else df
            )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )
        # Partition paths do not distinguish '' from null, and partition columns are never null here.
        return df.fillna("", table.partition_by)

    def has_partition(self, table: StoredTable, value: str) -> bool:
        """Check whether a table partitioned by one column has a partition for ``value``, which is not escaped."""
        folder, (column,) = (
            Folder(self.spark, f"{self.root}/{table.folder}"),
            table.partition_by,
        )
        return any(
            folder.exists(f"segment={segment}/{column}={value}")
            for segment in table.segments
        )

    def commit(self, release: Release) -> None:
        tables = {name: asdict(table) for name, table in release.tables.items()}
        manifest = {
            "tables": tables,
            "applied": release.applied,
            "notes": release.notes,
        }
        if not self._releases.create_json(_release_file(release.number), manifest):
            raise PublishConflictError(
                f"release {release.number} of {self.root} was published by another writer"
            )


class Draft:
    """An uncommitted release. Different tables may be written concurrently.

    A draft with a ``load_id`` saves a completion marker for every finished write. When the same load
    is retried on the same base release and input, those writes are reused instead of being repeated.
    """

    def __init__(self, base: Release, load_id: str | None, sequence: int):
        self.base = base
        self.target = base.target
        self.tables = dict(base.tables)
        self.notes = dict(base.notes)
        self._applied = dict(base.applied)
        self._receipts = None
        self._premises = ""
        self._steps: set[str] = set()
        if load_id is not None:
            self._applied[load_id] = sequence
            draft_name = f"{base.number + 1}-{_digest(load_id)}-{sequence}"
            self._receipts = Folder(
                self.target.spark, f"{self.target.root}/{_DRAFTS}/{draft_name}"
            )

    @property
    def resumed(self) -> bool:
        """Whether some of the draft's writes are already on disk."""
        return self._receipts is not None and bool(self._receipts.names())

    def clear(self) -> None:
        """Drop all existing tables and notes from the next release."""
        self.tables.clear()
        self.notes.clear()
        self.rely_on("no earlier tables")

    def rely_on(self, dependency: str) -> None:
        """Record a dependency, such as an input fingerprint, that a retry must match to reuse subsequent writes."""
        self._premises = _digest(self._premises + dependency)

    def preview(self) -> Release:
        """Return the draft's current state as a release, without committing it."""
        return Release(
            self.target,
            self.base.number + 1,
            dict(self.tables),
            self._applied,
            dict(self.notes),
        )

    def stage(self, name: str, data: Rows) -> DataFrame:
        """Write an intermediate result that will not be published, and read it back."""
        return self.target.scan(self._write(f"{_STAGED}-{name}", _STAGED, data, ()))

    def replace(
        self, name: str, data: Rows, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``data``, and read it back."""
        self.tables[name] = self._write(f"replace-{name}", name, data, partition_by)
        return self.target.scan(self.tables[name])

    def append(
        self, name: str, data: Rows, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``data`` to a table, creating it if absent, and read back only the appended rows."""
        appended = self._write(f"append-{name}", name, data, partition_by)
        self.tables[name] = (
            self.tables[name].extended(appended) if name in self.tables else appended
        )
        return self.target.scan(appended)

    def withdraw(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Logically delete an unpartitioned table's files that contain any given key, and return all their rows.

        The caller updates and re-appends the rows (copy-on-write). Finding the files reads only the key columns.
        """
        table = self.tables[name]
        key_hash = xxhash64(*keys_df.columns).alias("key")
        df = self.target.scan(table)
        if not table.rows:
            return df
        # Joining on a hash lets null keys match; a collision would only rewrite one extra file.
        lookup_df = broadcast_if_small(
            keys_df.select(key_hash, lit(True).alias("hit")).distinct()
        )
        joined_df = lookup_join(
            df.select(key_hash, "_metadata.file_path"), lookup_df, ["key"], "left"
        )
        files = (
            joined_df.groupBy("file_path")
            .agg(F.count("*"), F.max("hit").alias("hit"))
            .filter("hit")
            .collect()
        )
        segments, withdrawn = dict(table.segments), dict(table.withdrawn)
        for file_path, row_count, _ in files:
            segment, file_name = file_path.rpartition("segment=")[2].split("/")
            segments[segment] -= row_count
            withdrawn[segment] = [*withdrawn.get(segment, ()), file_name]
        segments = {
            segment: row_count for segment, row_count in segments.items() if row_count
        }
        withdrawn = {
            segment: names
            for segment, names in withdrawn.items()
            if segment in segments
        }
        self.tables[name] = replace(table, segments=segments, withdrawn=withdrawn)
        return df.filter(
            col("_metadata.file_name").isin(
                [file[0].rpartition("/")[2] for file in files]
            )
        )

    def merge_small_segments(self, name: str, below_rows: int, at_least: int) -> None:
        """Compact a table's small segments into one if there are ``at_least`` that many. The data is unchanged."""
        table = self.tables[name]
        small_segments = {
            segment: count
            for segment, count in table.segments.items()
            if count < below_rows
        }
        if len(small_segments) >= at_least:
            df = self.target.scan(replace(table, segments=small_segments)).hint(
                "rebalance", *table.partition_by
            )
            retained = {
                segment: count
                for segment, count in table.segments.items()
                if segment not in small_segments
            }
            compacted = self._write(f"merge-{name}", name, df, table.partition_by)
            self.tables[name] = replace(table, segments=retained | compacted.segments)

    def publish(self) -> Release:
        release = self.preview()
        self.target.commit(release)
        return release

    def _write(
        self, step: str, folder: str, data: Rows, partition_by: Sequence[str]
    ) -> StoredTable:
        if step in self._steps:
            raise ValueError(f"a draft takes each step once, but {step} came twice")
        self._steps.add(step)
        marker_file = f"{step}{self._premises}.json"
        if self._receipts is not None and self._receipts.exists(marker_file):
            return StoredTable(**self._receipts.read_json(marker_file))
        df = data if isinstance(data, DataFrame) else data()
        segment = f"s{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, expr("count(*) AS rows"))
        self.target.written[f"{folder}/segment={segment}"] = self.base.number + 1
        observed_df.write.partitionBy(*partition_by).parquet(
            f"{self.target.root}/{folder}/segment={segment}"
        )
        count = observation.get["rows"]
        table = StoredTable(
            folder,
            df.schema.jsonValue(),
            {segment: count} if count else {},
            list(partition_by),
        )
        if self._receipts is not None:
            self._receipts.create_json(marker_file, asdict(table))
        return table


def _release_file(number: int) -> str:
    return f"{number:010d}.json"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
