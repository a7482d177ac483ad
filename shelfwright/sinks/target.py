"""A versioned output directory that jobs publish their tables to.

Overwriting Parquet in place exposes partial results to readers and loses the old data if the job fails.
Instead, every write goes to a new directory, and a versioned manifest lists the active directories::

    score_card/_writes/write=4f2a.../date=2020-10-05/part-00000.parquet
    _versions/00000007.json

Parquet readers skip names that begin with an underscore, so a plain read of ``score_card`` cannot mix old
rows with new ones. Other tools query a table through the view maintained by ``Target.expose``.

Published directories are never modified or deleted here; ``Target.superseded`` lists those that a
retention job may delete. A target supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.files import HadoopPath
from shelfwright.functions.arrays import nested_literal, search_sorted
from shelfwright.session import estimate_write_tasks
from shelfwright.sinks.views import NULL_PARTITION, build_snapshot_sql, replace_view
from shelfwright.workspace import new_scratch_path

# Merges appended rows into one row per key. It must also be correct on any subset of those rows.
Reducer = Callable[[DataFrame], DataFrame]

_VERSIONS_DIR = "_versions"
_WRITES_DIR = "_writes"
_MIN_ID = -(2**63)


class UnpublishedTableError(LookupError):
    """Raised when the requested table does not exist in the target."""


@dataclass(frozen=True)
class Table:
    """A table's name and partitioning scheme.

    Attributes:
        partition_by: The partition column, of date or integer type.
        derived_from: SQL expression for the partition column, if it is not part of the table's schema.
        ranged: Whether the table is range-partitioned, with each partition value as an inclusive lower bound.
        bulky: Whether the output is much larger than its input. If so, it is written without a shuffle,
            as one file per task and partition, instead of being rebalanced into fewer files.
    """

    name: str
    partition_by: str | None = None
    derived_from: str | None = None
    ranged: bool = False
    bulky: bool = False

    @classmethod
    def by_day(cls, name: str, timestamp_column: str) -> Table:
        """Define a table partitioned by the date of a timestamp column."""
        return cls(name, "day", f"date({timestamp_column})")

    @classmethod
    def by_id(cls, name: str, id_column: str) -> Table:
        """Define a table partitioned by ID range, so a batch of recent IDs touches few partitions.

        It starts as a single range. ``compaction`` splits ranges as they grow, whatever the ID distribution.
        """
        return cls(name, "ids_from", id_column, ranged=True)


class Target:
    """A snapshot of the tables in a directory, as of when it was opened or last published."""

    def __init__(self, spark: SparkSession, directory: str | None = None) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, directory or new_scratch_path(spark))
        versions = [
            name
            for name in (self.folder / _VERSIONS_DIR).children()
            if name.endswith(".json")
        ]
        self._published: dict[str, Any] = {
            "version": 0,
            "tables": {},
            "progress": {},
            "views": {},
        }
        if versions:
            self._published = json.loads(
                (self.folder / f"{_VERSIONS_DIR}/{versions[-1]}").read_text()
            )
        self._state = self._published
        self._new_folders: list[HadoopPath] = []
        self._view_queries: dict[tuple[str, str], str] = {}

    @property
    def progress(self) -> dict[str, Any]:
        """Checkpoint state per job. Updates made inside ``publishing`` are committed with the tables."""
        return self._state["progress"]

    def reopened(self) -> Target:
        """Return a new target for the same directory at its latest published version."""
        return Target(self.spark, str(self.folder))

    def before_block(self) -> Target:
        """Return a snapshot for reading that excludes the open ``publishing`` block's uncommitted writes."""
        snapshot = copy.copy(self)
        snapshot._state = self._published
        return snapshot

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables in the target."""
        return sorted(self._state["tables"])

    def tables(self) -> list[Table]:
        """Return all table definitions, including their partitioning."""
        return [Table(**entry["layout"]) for entry in self._state["tables"].values()]

    def has(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return table.name in self._state["tables"]

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Map each non-empty partition of a table to its directories."""
        dirs_by_partition = defaultdict(list)
        for directory in self._folders(table) if self.has(table) else []:
            dirs_by_partition[_parse_partition_value(directory)].append(directory)
        return dict(dirs_by_partition)

    def partition(self, table: Table, split_points: Iterable[int] = ()) -> Column:
        """Return an expression for a row's partition value, as a date or integer."""
        value = F.expr(table.derived_from or table.partition_by)
        if not table.ranged:
            return value
        bounds = sorted({_MIN_ID, *map(int, self.partitions(table)), *split_points})
        return nested_literal(bounds, "array<long>")[
            F.greatest(search_sorted(value, bounds), F.lit(1)) - 1
        ]

    def partitions_of(self, table: Table, rows: DataFrame) -> set[str] | None:
        """Collect the partition values of ``rows``, at most one per day or range. ``None`` means all."""
        if table.partition_by is None:
            return None
        values_df = (
            rows.select(self.partition(table).alias("value"))
            .distinct()
            .selectExpr("string(value)")
        )
        return {value or NULL_PARTITION for (value,) in values_df.collect()}

    def path(self, table: Table, directory: str = "") -> HadoopPath:
        """Return the path to one of a table's data directories."""
        return self.folder / f"{table.name}/{_WRITES_DIR}/{directory}"

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. Later writes do not affect the result."""
        directories = self._folders(table)
        if partitions is not None:
            directories = [
                path
                for path in directories
                if _parse_partition_value(path) in partitions
            ]
        return self._scan(table, directories)

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back if the block fails."""
        if self._state is not self._published:
            raise RuntimeError("publishing blocks cannot be nested")
        self._state, self._new_folders = copy.deepcopy(self._published), []
        try:
            yield
        except BaseException:
            for directory in self._new_folders:
                directory.discard()
            raise
        else:
            self._state["version"] += 1
            manifest_path = (
                self.folder / f"{_VERSIONS_DIR}/{self._state['version']:08d}.json"
            )
            manifest_path.create_text(json.dumps(self._state))
            self._published = self._state
        finally:
            self._state = self._published
        self._point_views()

    def write(
        self, table: Table, rows: DataFrame, replacing: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the partitions in ``replacing``, with ``rows``. Pass ``()`` to append.

        Returns the new rows, read back from the written files.
        """
        retained_dirs = []
        if replacing is not None and self.has(table):
            self.require_same_columns(table, rows)
            retained_dirs = [
                path
                for path in self._folders(table)
                if _parse_partition_value(path) not in replacing
            ]
        return self._write(table, rows, retained_dirs)

    def rewrite(
        self,
        table: Table,
        directories: Collection[str],
        reducer: Reducer | None,
        split_points: Iterable[int],
    ) -> None:
        """Compact directories into one write, applying ``reducer`` and splitting ranges at ``split_points``."""
        rows = self._scan(table, list(directories))
        retained_dirs = [
            path for path in self._folders(table) if path not in directories
        ]
        self._write(
            table, reducer(rows) if reducer else rows, retained_dirs, split_points
        )

    def publish(
        self, table: Table, rows: DataFrame, replacing: Collection[str] | None = None
    ) -> DataFrame:
        """Write and commit in one step, and return the full published table."""
        with self.publishing():
            self.write(table, rows, replacing)
        return self.read(table)

    def require_same_columns(self, table: Table, rows: DataFrame) -> None:
        """Raise unless the table exists and has the same column names and types as ``rows``."""
        expected = self._schema(table).simpleString()
        actual = rows.schema.simpleString()
        if expected != actual:
            raise ValueError(f"table {table.name} holds {expected}, not {actual}")

    def expose(self, database: str, tables: Iterable[Table]) -> None:
        """Register a view in a catalog database that tracks the current snapshot of each table.

        Every later commit, from any job, updates each view atomically.
        """
        with self.publishing():
            self._state["views"].update({table.name: database for table in tables})

    def superseded(self) -> list[str]:
        """List the write or partition directories that are no longer referenced or were never published."""
        unreferenced = []
        for table in map(Table, self.folder.children()):
            active_dirs = set(self._folders(table)) if self.has(table) else set()
            partly_active = {
                path.partition("/")[0] for path in active_dirs
            } - active_dirs
            for write_dir in self.path(table).children():
                candidates = (
                    self._partition_folders(table, write_dir)
                    if write_dir in partly_active
                    else [write_dir]
                )
                unreferenced += [
                    str(self.path(table, path))
                    for path in candidates
                    if path not in active_dirs
                ]
        return unreferenced

    def _point_views(self) -> None:
        for table in (
            table for table in self.tables() if table.name in self._state["views"]
        ):
            view, writes = (self._state["views"][table.name], table.name), defaultdict(
                list
            )
            for directory in self._folders(table):
                writes[directory.partition("/")[0]].append(
                    _parse_partition_value(directory)
                )
            paths = {
                self.path(table, write_dir).absolute(): partitions
                for write_dir, partitions in writes.items()
            }
            query = build_snapshot_sql(self._schema(table), table.partition_by, paths)
            if self._view_queries.get(view) != query:
                replace_view(
                    self.spark, *view, query, (self.folder / "_views").absolute()
                )
                self._view_queries[view] = query

    def _entry(self, table: Table) -> dict[str, Any]:
        if not self.has(table):
            available_tables = ", ".join(self.table_names()) or "no tables"
            message = f"{table.name} has not been published in {self.folder}, which holds {available_tables}"
            raise UnpublishedTableError(message)
        return self._state["tables"][table.name]

    def _folders(self, table: Table) -> list[str]:
        return self._entry(table)["folders"]

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        retained_dirs: list[str],
        split_points: Iterable[int] = (),
    ) -> DataFrame:
        if self._state is self._published:
            raise RuntimeError("tables are written inside a publishing block")
        write_dir = f"write={uuid.uuid4()}"
        self._new_folders.append(output_path := self.path(table, write_dir))
        if table.partition_by is None:
            rows.write.parquet(str(output_path))
            new_dirs = [write_dir]
        else:
            output_df = rows.withColumn(
                table.partition_by, self.partition(table, split_points)
            )
            if table.bulky and (num_tasks := estimate_write_tasks(rows.sparkSession)):
                writer = output_df.coalesce(num_tasks).write.option(
                    "compression", "zstd"
                )
            else:
                # Rebalancing yields a few well-sized files per partition and splits skewed ones across tasks.
                writer = output_df.hint("rebalance", table.partition_by).write
            writer.partitionBy(table.partition_by).parquet(str(output_path))
            new_dirs = self._partition_folders(table, write_dir)
        entry = {
            "layout": asdict(table),
            "schema": rows.schema.jsonValue(),
            "folders": retained_dirs + new_dirs,
        }
        self._state["tables"][table.name] = entry
        return self._scan(table, new_dirs)

    def _partition_folders(self, table: Table, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{child}"
            for child in self.path(table, write_dir).children()
            if "=" in child
        ]

    def _scan(self, table: Table, directories: list[str]) -> DataFrame:
        schema = self._schema(table)
        base_path = str(self.path(table))
        if not directories:
            return self.spark.range(0).select(
                [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{directory}" for directory in directories)
        ).select(schema.names)


def _parse_partition_value(directory: str) -> str:
    """Extract the value from ``write=.../column=value``, or an empty string for an unpartitioned table."""
    return directory.partition("/")[2].partition("=")[2]
