"""Incremental updates to stored series in which each row links to its successor, such as intervals.

A change only affects rows that overlap its day. However late it arrives, earlier days are not read, later
days are read only up to the next row in its series, and only the overlapping rows are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.operators.joins import null_safe_join, aggregate_for_skew_join
from shelfwright.sinks.target import Table, Target
from shelfwright.sinks.views import NULL_PARTITION
from shelfwright.workspace import set_aside

_INITIAL_SEARCH_DAYS = 2


@dataclass(frozen=True, eq=False)
class SuccessorLinkedTable:
    """A table partitioned by the date of each row's successor, which is null for the last row in a series.

    Attributes:
        keys: Columns that identify a series, compared with null-safe equality.
        links: Maps each column copied from the successor to its source column. The time column must be first.
    """

    table: Table
    keys: Sequence[str]
    links: Mapping[str, str]

    def splice(
        self,
        target: Target,
        changes: DataFrame,
        relink: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> tuple[DataFrame, set[str]]:
        """Replace rows that overlap a day on which their series has ``changes``, matched by keys and time.

        ``relink`` builds the replacements from the overlapping rows and the successor of each changed date
        range (key and linked columns only). Returns the rows written and the partitions they replace.
        """
        with set_aside(
            changes.select(*self.keys, self._own_day.alias("day")).distinct()
        ) as days:
            days_by_key = aggregate_for_skew_join(
                days, self.keys, F.collect_list("day").alias("days")
            )

            def flag_overlaps(partitions: set[str]) -> DataFrame:
                df = null_safe_join(
                    target.read(self.table, partitions), days_by_key, self.keys, "left"
                )
                return df.withColumn("overlaps", F.exists("days", self._overlaps)).drop(
                    "days"
                )

            with set_aside(
                flag_overlaps(self._nearby(target, days)).filter("overlaps IS NOT NULL")
            ) as candidates:
                overlapping = candidates.filter("overlaps").drop("overlaps")
                affected_partitions = target.partitions_of(self.table, overlapping)
                unchanged = (
                    flag_overlaps(affected_partitions)
                    .filter("overlaps IS NOT TRUE")
                    .drop("overlaps")
                )
                updated = unchanged.unionByName(
                    relink(overlapping, self._successors(candidates, days))
                )
                return (
                    target.write(self.table, updated, replacing=affected_partitions),
                    affected_partitions,
                )

    @property
    def _own_day(self) -> Column:
        return F.col(next(iter(self.links.values()))).cast("date")

    @property
    def _next_day(self) -> Column:
        return F.col(next(iter(self.links))).cast("date")

    def _overlaps(self, day: Column) -> Column:
        return day.between(self._own_day, F.coalesce(self._next_day, day))

    def _nearby(self, target: Target, changed_days: DataFrame) -> set[str]:
        """Find the partitions containing overlapping rows, using an exponentially growing lookahead.

        The search for a change stops once the lookahead includes a later row or the last row of its series.
        """
        last_rows = target.read(self.table, {NULL_PARTITION}).select(
            *self.keys, self._own_day.alias("last")
        )
        unresolved = null_safe_join(changed_days, last_rows, self.keys, "inner").filter(
            "day <= last"
        )
        partitions = {NULL_PARTITION}
        lookahead_days = _INITIAL_SEARCH_DAYS
        while True:
            search_dates = F.sequence(
                "day", F.least(F.date_add("day", lookahead_days), "last")
            ).cast("array<string>")
            date_bounds = unresolved.groupBy("day").agg(F.max("last").alias("last"))
            search_ranges = date_bounds.select(
                search_dates, F.col("last").cast("string")
            ).collect()
            partitions.update(name for names, _ in search_ranges for name in names)
            unread = target.partitions(self.table).keys() - partitions
            if not any(
                names[0] < name <= last_day
                for names, last_day in search_ranges
                for name in unread
            ):
                return partitions
            unresolved = self._out_of_reach(
                unresolved, target.read(self.table, partitions), lookahead_days
            )
            lookahead_days *= 4

    def _out_of_reach(
        self, changes: DataFrame, df: DataFrame, lookahead_days: int
    ) -> DataFrame:
        """Return the changes whose series neither ends nor has a later date within ``lookahead_days``."""
        search_end = F.date_add("day", lookahead_days)
        successor_days = aggregate_for_skew_join(
            df, self.keys, F.collect_set(self._next_day).alias("seen")
        )
        joined = null_safe_join(
            changes.filter(F.col("last") > search_end),
            successor_days,
            self.keys,
            "inner",
        )
        has_successor = F.exists(
            "seen", lambda next_day: next_day.between(F.date_add("day", 1), search_end)
        )
        return joined.filter(~has_successor).drop("seen")

    def _successors(self, candidates: DataFrame, changed_days: DataFrame) -> DataFrame:
        """Return the series' first row after each changed day, unless that row's day also changed."""
        linked_cols = list(self.links.values())
        endpoints = candidates.select(*self.keys, *linked_cols).union(
            candidates.select(*self.keys, *self.links)
        )
        dated_endpoints = endpoints.select(
            *self.keys, self._own_day.alias("day"), F.struct(*linked_cols).alias("row")
        )
        events = dated_endpoints.filter("day IS NOT NULL").unionByName(
            changed_days, allowMissingColumns=True
        )
        by_day = events.groupBy(*self.keys, "day").agg(
            F.min("row").alias("first"), F.bool_or(F.isnull("row")).alias("changed")
        )
        after_change = F.lag("changed").over(
            Window.partitionBy(*self.keys).orderBy("day")
        )
        successors = by_day.withColumn("after_change", after_change).filter(
            "after_change AND NOT changed"
        )
        return successors.select(*self.keys, "first.*")
