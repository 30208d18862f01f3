"""Running totals, running maxima and lag/lead values over groups of any size.

A window function processes each group in a single task. To avoid that bottleneck, rows are
range-partitioned by sort order. Each range is scanned independently, and the carry-over from the
preceding or following ranges comes from a second window over one summary row per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemart.operators.joins import lookup_join
from lakemart.runtime import checkpoint

MAX_GROUP_ROWS = 5_000
_RANGE = "_range"


@dataclass(frozen=True)
class Scan:
    """The definition of one output column of `Ordered.scan`.

    `over` computes the column from values and a window, `summarize` aggregates a range's values and
    sort keys to one value, and `combine` merges a range's local result with the carry-over from
    other ranges.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of the group's preceding rows, or 0 if there are none."""
    return Scan(
        value,
        over=lambda values, window: F.zeroifnull(
            F.sum(values).over(_preceding_rows(window))
        ),
        summarize=lambda values, sort_key: F.sum(values),
        combine=lambda local, carry: local + F.zeroifnull(carry),
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum value in the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: F.max(values).over(_preceding_rows(window)),
        summarize=lambda values, sort_key: F.max(values),
        combine=F.greatest,
    )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Build a scan for the next row's `columns` as a struct, or null for the group's last row."""
    return Scan(
        F.struct(*columns),
        over=lambda values, window: F.lead(values).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Ordered:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def bounded(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Ordered:
        """Use a plain window for groups known to be small, such as one row per day."""
        return cls(rows, keys, order)

    @classmethod
    def split(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_ranges: int | None = None,
    ) -> Ordered:
        """Range-partition groups of any size. Without `num_ranges`, Spark adapts to the data size."""
        partition_args = [num_ranges] if num_ranges else []
        partitioned_df = rows.repartitionByRange(*partition_args, *keys, *order)
        # Range boundaries are sampled, so checkpoint to give every consumer the same partitions.
        return cls(
            checkpoint(partitioned_df.withColumn(_RANGE, F.spark_partition_id())),
            keys,
            order,
        )

    @classmethod
    def measured(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Ordered:
        """Count rows per group and split only if one is large. Suits groups that are usually small."""
        large_groups = (
            rows.groupBy(*keys).count().where(F.col("count") > MAX_GROUP_ROWS)
        )
        return (cls.bounded if large_groups.isEmpty() else cls.split)(rows, keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by scans."""
        return self._rows.drop(_RANGE)

    def where(self, condition: Column) -> Ordered:
        """Filter the rows; subsequent scans see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> Ordered:
        """Add one column per scan, named after its keyword argument."""
        is_split = _RANGE in self._rows.columns
        partition_cols = [*self.keys, _RANGE] if is_split else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        rows = self._rows.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        if is_split:
            # Safe to broadcast: only a range's first and last groups can cross its boundaries, so
            # there are at most two rows per range.
            carry_df = F.broadcast(self._beyond_ranges(scans))
            combined_cols = {
                name: scan.combine(F.col(name), F.col("_outside")[name])
                for name, scan in scans.items()
            }
            rows = lookup_join(rows, carry_df, partition_cols, "left", nulls_match=True)
            rows = rows.withColumns(combined_cols).drop("_outside")
        return replace(self, _rows=rows)

    def _beyond_ranges(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each range's carry-over values for groups that span multiple ranges."""
        sort_key = F.struct(*self.order)
        summaries = self._rows.groupBy(*self.keys, _RANGE).agg(
            *(
                scan.summarize(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        group_window = Window.partitionBy(*self.keys)
        carry_cols = [
            scan.over(F.col(name), group_window.orderBy(_RANGE)).alias(name)
            for name, scan in scans.items()
        ]
        spans_ranges = F.count("*").over(group_window) > 1
        return summaries.select(
            *self.keys,
            _RANGE,
            F.when(spans_ranges, F.struct(*carry_cols)).alias("_outside"),
        ).where(F.col("_outside").isNotNull())


def count_below(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the number of rows in the group that have a strictly lower value.

    Keys and values must not be null. Rows are pre-aggregated by value, so ties are scanned as one
    row.
    """
    rows = rows.withColumn("_value", value)
    value_counts = Ordered.split(
        rows.groupBy(*keys, "_value").count(), keys, ["_value"]
    )
    lower_counts = value_counts.scan(**{name: sum_before(F.col("count"))}).rows.drop(
        "count"
    )
    return lookup_join(rows, lower_counts, [*keys, "_value"]).drop("_value")
