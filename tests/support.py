"""Helpers for comparing Spark results with the reference SQL definitions."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import timedelta
from functools import cache
from io import StringIO

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwright import definitions
from shelfwright.settings import DEFAULTS
from shelfwright.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS


class DuckDBOracle:
    """Run the SQL definitions on a source folder in DuckDB, materializing each one once as a table.

    ``days_earlier`` moves the as-of time back by that many days and excludes rows that arrived after it.
    """

    def __init__(
        self, folder: str, days_earlier: int = 0, empty_tables: tuple[str, ...] = ()
    ) -> None:
        self.database = duckdb.connect()
        self.as_of = DEFAULTS.as_of - timedelta(days=days_earlier)
        for table in SCHEMAS:
            predicate = "false" if table in empty_tables else "true"
            if days_earlier and table in ARRIVAL_COLUMNS:
                predicate = f"{ARRIVAL_COLUMNS[table]} <= '{self.as_of}'"
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet' WHERE {predicate}"
            )

    def table(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", uses=[name])

    def query(
        self, sql: str, uses: Sequence[str] = (), **arrow_tables: pa.Table
    ) -> pa.Table:
        for name in uses:
            for definition in (*definitions.resolve_dependencies(name), name):
                definition_sql = definitions.read_definition(definition).replace(
                    str(DEFAULTS.as_of), str(self.as_of)
                )
                self.database.execute(
                    f"CREATE TABLE IF NOT EXISTS {definition} AS {definition_sql}"
                )
        for name, table in arrow_tables.items():
            self.database.register(name, table)
        return pa.table(self.database.sql(sql))

    def row(
        self, sql: str, uses: Sequence[str] = (), **arrow_tables: pa.Table
    ) -> tuple:
        (record,) = self.query(sql, uses, **arrow_tables).to_pylist()
        return tuple(record.values())


@cache
def expected(folder: str) -> DuckDBOracle:
    return DuckDBOracle(folder)


def to_spark(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, using TIMESTAMP_NTZ for naive timestamps."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan before execution."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    tuples = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, reference = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, reference)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in reference.schema
    ]
    assert actual.num_rows == reference.num_rows
    float_columns = {
        field.name for field in reference.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            reference.column_names, key=lambda name: name in float_columns
        )
    ]
    actual, reference = actual.sort_by(sort_keys), reference.sort_by(sort_keys)
    for name, _ in sort_keys:
        if actual[name].equals(reference[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), reference[name].to_pylist())
        ):
            matcher = (
                pytest.approx(expected_value, rel=1e-9, abs=1e-9)
                if isinstance(expected_value, float)
                else expected_value
            )
            assert actual_value == matcher, [
                table.slice(index, 1).to_pylist() for table in (actual, reference)
            ]
