"""Window calculations over series that may be too large for one task.

A plain window sends a whole series to one task. Here a series is split into ordered slices that are
processed independently. Only the boundary rows of each slice are shuffled to a single task, to
propagate values between neighbouring slices. The plans stay linear: there are no self-joins, so the
input is computed once.

``slice_by`` must be non-null and non-decreasing in the sort order of the series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwright.functions.numbers import coalesce_zero


@dataclass(frozen=True, eq=False)
class SeriesSpec:
    """The partition keys, sort order and slicing of a series.

    Without ``slice_by``, Spark samples the rows and range-partitions them evenly. That costs an extra
    shuffle, but suits sort keys with an unknown distribution, such as in a ranking.

    Set ``long_slices`` when few rows lie on a slice boundary. ``with_neighbours`` then reads its first
    shuffle twice, and sends only the boundary rows through the second.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_by: Column | None = None
    long_slices: bool = False

    def with_neighbours(
        self,
        df: DataFrame,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add ``lag`` and ``lead`` values to each row. Mappings are {output column: source column}."""
        offset_specs = [
            (name, F.lag(source), "_opens") for name, source in (previous or {}).items()
        ]
        offset_specs += [
            (name, F.lead(source), "_closes")
            for name, source in (following or {}).items()
        ]
        is_boundary = F.expr("_opens OR _closes")
        slice_window = self._inside_slice()
        boundary_window = self._across_slices(is_boundary)
        sliced_df = self._with_ends(
            df,
            *(
                neighbour.over(slice_window).alias(name)
                for name, neighbour, _ in offset_specs
            ),
        )
        cross_slice_cols = {
            name: F.when(
                F.col(boundary_flag), neighbour.over(boundary_window)
            ).otherwise(F.col(name))
            for name, neighbour, boundary_flag in offset_specs
        }
        if self.long_slices:
            result_df = (
                sliced_df.filter(is_boundary)
                .withColumns(cross_slice_cols)
                .union(sliced_df.filter(~is_boundary))
            )
        else:
            result_df = sliced_df.withColumns(cross_slice_cols)
        return result_df.drop("_slice", "_opens", "_closes")

    def with_running_total(
        self, df: DataFrame, output_col: str, value: Column, total: str | None = None
    ) -> DataFrame:
        """Add the running sum of a non-null ``value`` and, optionally, the series sum as column ``total``."""
        is_slice_end = F.col("_closes")
        start = Window.unboundedPreceding
        boundary_window = self._across_slices(is_slice_end)
        frames = {"_earlier": boundary_window.rowsBetween(start, -1)}
        if total:
            frames[total] = boundary_window.rowsBetween(
                start, Window.unboundedFollowing
            )
        sliced_df = self._with_ends(
            df,
            F.sum(value).over(_cumulative_window(self._inside_slice())).alias("_own"),
        )
        boundary_sums = {
            name: F.when(is_slice_end, F.sum("_own").over(frame))
            for name, frame in frames.items()
        }
        propagated_sums = {
            name: F.first(name, ignorenulls=True).over(self._whole_slice())
            for name in frames
        }
        partial_sums_df = sliced_df.withColumns(boundary_sums).withColumns(
            propagated_sums
        )
        result_df = partial_sums_df.withColumn(
            output_col, coalesce_zero("_earlier") + F.col("_own")
        )
        return result_df.drop("_slice", "_opens", "_closes", "_own", "_earlier")

    def with_position(
        self, df: DataFrame, output_col: str, total: str | None = None
    ) -> DataFrame:
        """Add the 1-based row number per series and, optionally, the series length as column ``total``."""
        return self.with_running_total(df, output_col, F.lit(1), total)

    def with_last_known(
        self, df: DataFrame, output_col: str, value: Column, gaps_only: bool = False
    ) -> DataFrame:
        """Forward-fill the last non-null ``value`` into ``output_col``.

        With ``gaps_only``, rows that already have a value are dropped as soon as it has been propagated.
        """
        is_boundary = F.expr("_opens OR _closes")
        output_filter = F.col("_is_gap") if gaps_only else F.lit(True)
        last_in_slice = F.last(value, ignorenulls=True).over(
            _cumulative_window(self._inside_slice())
        )
        sliced_df = self._with_ends(
            df, last_in_slice.alias(output_col), value.isNull().alias("_is_gap")
        )
        last_across_slices = F.last(output_col, ignorenulls=True).over(
            _cumulative_window(self._across_slices(is_boundary))
        )
        boundary_filled_df = sliced_df.filter(
            output_filter | F.col("_closes")
        ).withColumn(
            output_col,
            F.when(is_boundary, last_across_slices).otherwise(F.col(output_col)),
        )
        # A row that is still null follows only gaps in its slice, so the slice's first row survives the filter.
        slice_start_value = F.first(output_col).over(
            _cumulative_window(self._whole_slice().orderBy(F.desc("_opens")))
        )
        filled_df = boundary_filled_df.filter(output_filter).withColumn(
            output_col, F.coalesce(output_col, slice_start_value)
        )
        return filled_df.drop("_slice", "_opens", "_closes", "_is_gap")

    def _with_ends(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Add ``_slice``, its first-row and last-row flags ``_opens`` and ``_closes``, and ``extra_cols``."""
        slice_window = self._inside_slice()
        is_slice_start = F.lag("_slice").over(slice_window).isNull()
        is_slice_end = F.lead("_slice").over(slice_window).isNull()
        return self._sliced(df).select(
            "*",
            is_slice_start.alias("_opens"),
            is_slice_end.alias("_closes"),
            *extra_cols,
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self.slice_by is not None:
            return df.withColumn("_slice", self.slice_by)
        # Range boundaries are fixed before the shuffle, so slices are stable across task retries.
        return df.repartitionByRange(*self.keys, *self.order).withColumn(
            "_slice", F.spark_partition_id()
        )

    def _whole_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice")

    def _inside_slice(self) -> WindowSpec:
        return self._whole_slice().orderBy(*self.order)

    def _across_slices(self, is_boundary: Column) -> WindowSpec:
        """Return a window that groups a series' boundary rows together and partitions the rest by slice."""
        return Window.partitionBy(
            *self.keys, F.when(~is_boundary, F.col("_slice"))
        ).orderBy("_slice", "_closes")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
