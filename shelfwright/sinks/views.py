"""Catalog views that let readers query the current snapshot of a published table by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# The placeholder Spark uses for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_snapshot_sql(
    schema: StructType, partition_by: str | None, writes: Mapping[str, Sequence[str]]
) -> str:
    """Build the query for a table snapshot. ``writes`` maps each active write path to its active partitions."""

    def build_select(value: str | None) -> str:
        names = [_quote_identifier(field.name) for field in schema]
        dtypes = [field.dataType.simpleString() for field in schema]
        return "SELECT " + ", ".join(
            f"CAST({value or name} AS {dtype}) AS {name}"
            for name, dtype in zip(names, dtypes)
        )

    def build_scan(path: str, partitions: Sequence[str]) -> str:
        in_list = ", ".join(f"'{partition}'" for partition in partitions)
        predicate = (
            f"coalesce(string({partition_by}), '{NULL_PARTITION}') IN ({in_list})"
        )
        return f"{build_select(None)} FROM parquet.{_quote_identifier(path)} WHERE {predicate if partition_by else 'true'}"

    return (
        " UNION ALL ".join(build_scan(*write) for write in writes.items())
        or f"{build_select('NULL')} WHERE false"
    )


def replace_view(
    spark: SparkSession, database: str, name: str, query: str, location: str
) -> None:
    """Atomically create or replace a view, creating the database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :at",
        {"at": location},
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
