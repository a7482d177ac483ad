"""Readers for a source directory containing one ``<table>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.files import HadoopPath
from shelfwright.functions.times import timestamp_ntz_literal
from shelfwright.session import create_sized_session
from shelfwright.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS, find_schema_mismatches
from shelfwright.workspace import map_concurrently

MONTHLY_BOUNDARIES = (datetime(2020, 10, 1), datetime(2020, 11, 1))


class SourceSchemaError(ValueError):
    """Raised when a source table is missing, lacks a column or has a column of the wrong type."""


def table_path(source_dir: str, table: str) -> str:
    """Return the path to a table in a source directory."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schemas(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> None:
    """Validate Parquet footers against the declared schemas, reporting all mismatches in one error.

    Reading with a declared schema fills missing columns with nulls, so jobs validate before writing.
    """

    def validate_table(table: str) -> list[str]:
        path = table_path(source_dir, table)
        if not HadoopPath(spark, path).exists():
            return [f"{table} is missing"]
        return find_schema_mismatches(table, spark.read.parquet(path).schema)

    errors = [
        error
        for table_errors in map_concurrently(spark, validate_table, tables)
        for error in table_errors
    ]
    if errors:
        raise SourceSchemaError("; ".join(errors))


def fingerprint(spark: SparkSession, source_dir: str) -> list[list[int]]:
    """Return each source table's size and modification time, to detect file changes between runs."""
    paths = [HadoopPath(spark, table_path(source_dir, table)) for table in SCHEMAS]
    return [[path.size(), path.modified_at()] for path in paths]


def create_session_for_sources(spark: SparkSession, source_dir: str) -> SparkSession:
    """Create a session tuned to the total size of the source tables, using ``create_sized_session``."""
    paths = [HadoopPath(spark, table_path(source_dir, table)) for table in SCHEMAS]
    return create_sized_session(
        spark, sum(path.size() for path in paths if path.exists())
    )


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return read_files(spark, table, [table_path(source_dir, table)])


def read_files(spark: SparkSession, table: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files of a source table. ``paths`` may be empty."""
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)


def list_files(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> DataFrame:
    """List the files of the given tables as ``feed``, ``path`` and ``stamp`` (size and modification time)."""

    def list_table_files(table: str) -> DataFrame:
        files_df = spark.read.format("binaryFile").load(table_path(source_dir, table))
        file_fingerprint = F.concat_ws(" ", "length", F.unix_millis("modificationTime"))
        return files_df.select(
            F.lit(table).alias("feed"), "path", file_fingerprint.alias("stamp")
        )

    return reduce(DataFrame.union, map(list_table_files, tables))


def read_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream the files that land in a source table's directory or its subdirectories."""
    path = HadoopPath(spark, table_path(source_dir, table))
    if not path.exists() or path.file_size() is not None:
        raise SourceSchemaError(f"{path} must be a folder to be read as a stream")
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        str(path), recursiveFileLookup=True
    )


class Sources:
    """Source tables by name, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Read the tables of a source directory in a session tuned to their size."""
        session = create_session_for_sources(spark, source_dir)
        return cls(lambda table: read_table(session, source_dir, table))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, name_overrides: Mapping[str, str] | None = None
    ) -> Sources:
        """Read catalog tables or views, projected to the declared schemas.

        ``name_overrides`` maps source table names to catalog names where they differ.
        """
        return cls(
            lambda table: spark.table((name_overrides or {}).get(table, table)).to(
                SCHEMAS[table]
            )
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def replace(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables replaced."""
        return Sources(lambda table: tables[table] if table in tables else self[table])

    def known_at(self, as_of: datetime) -> Sources:
        """Filter to rows that arrived at or before ``as_of`` (UTC)."""
        return self._arrived(lambda arrival: arrival <= timestamp_ntz_literal(as_of))

    def arrived_between(self, start: datetime | None, end: datetime | None) -> Sources:
        """Filter to rows that arrived in ``[start, end)``. ``None`` leaves that side unbounded."""
        batch = (
            self._arrived(lambda arrival: arrival >= timestamp_ntz_literal(start))
            if start
            else self
        )
        return (
            batch._arrived(lambda arrival: arrival < timestamp_ntz_literal(end))
            if end
            else batch
        )

    def batches(
        self, boundaries: Sequence[datetime] = MONTHLY_BOUNDARIES
    ) -> list[Sources]:
        """Split rows into batches by arrival time. Each boundary starts a new batch."""
        return [
            self.arrived_between(*bounds)
            for bounds in pairwise([None, *sorted(boundaries), None])
        ]

    def arrival_span(self, tables: Sequence[str]) -> list[datetime]:
        """Return the earliest and latest arrival times across ``tables``, or an empty list if they have no rows."""
        arrivals_df = reduce(
            DataFrame.union,
            [self[table].select(ARRIVAL_COLUMNS[table]) for table in tables],
        )
        bounds = (
            arrivals_df.toDF("at")
            .selectExpr("string(min(at))", "string(max(at))")
            .first()
        )
        return [datetime.fromisoformat(bound) for bound in bounds if bound]

    def _arrived(self, predicate: Callable[[Column], Column]) -> Sources:
        def load_table(table: str) -> DataFrame:
            if table not in ARRIVAL_COLUMNS:
                return self[table]
            return self[table].filter(predicate(F.col(ARRIVAL_COLUMNS[table])))

        return Sources(load_table)
