"""Current and historical source freshness checks, and volume anomaly detection."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.times import (
    MICROSECOND,
    to_naive_utc,
    timestamp_ntz_literal,
    micros_between,
)
from lakemart.operators.joins import union_with_source_label
from lakemart.operators.ordered import Ordered, last_before
from lakemart.runtime import create_small_df
from lakemart.sources.tables import Table
from lakemart.star import Tables


@dataclass(frozen=True)
class FreshnessThresholds:
    """Data age thresholds. None disables a threshold, and an age equal to one doesn't breach it."""

    warn_after: timedelta | None = timedelta(hours=1)
    error_after: timedelta | None = timedelta(hours=24)

    def status(self, age_micros: Column) -> Column:
        """Classify an age as 'pass', 'warn' or 'error'. A null age is an error."""
        status = F.when(age_micros.isNull(), "error")
        for severity, threshold in (
            ("error", self.error_after),
            ("warn", self.warn_after),
        ):
            if threshold is not None:
                status = status.when(age_micros > threshold // MICROSECOND, severity)
        return status.otherwise("pass")


@dataclass(frozen=True)
class FreshnessRule:
    """The timestamp column and thresholds used to check a table's freshness."""

    stamp: str = "_synced_at"
    limits: FreshnessThresholds = FreshnessThresholds()


def check_source_freshness(
    tables: Tables,
    as_of: datetime,
    rules: FreshnessThresholds | Mapping[str, FreshnessRule] = FreshnessThresholds(),
) -> DataFrame:
    """Check the age of each table's latest timestamp against shared thresholds or its own rule."""

    def check_table(name: str) -> DataFrame:
        rule = (
            FreshnessRule(limits=rules)
            if isinstance(rules, FreshnessThresholds)
            else rules.get(name, FreshnessRule())
        )
        latest_df = tables[name].agg(F.max(rule.stamp).alias("last_synced_at"))
        age = micros_between(F.col("last_synced_at"), timestamp_ntz_literal(as_of))
        return latest_df.withColumns(
            {"age_micros": age, "status": rule.limits.status(age)}
        )

    return union_with_source_label({name: check_table(name) for name in tables})


def record_freshness_results(
    tables: Tables,
    rules: Mapping[str, FreshnessRule],
    check_times: Iterable[datetime],
    results_table: Table,
) -> DataFrame:
    """Record each table's freshness as of one or more check times, and return all stored results.

    A check includes only rows that had landed by its time, using the rule's timestamp column if
    there is no `_landed_at`, so later rows never change a result. Each table is read once,
    regardless of the number of check times.
    """
    check_times = sorted({to_naive_utc(check_time) for check_time in check_times})
    results = union_with_source_label(
        {
            name: _evaluate_freshness(tables[name], rule, check_times)
            for name, rule in rules.items()
        }
    )
    in_check_times = F.array_contains(
        _timestamp_array_literal(check_times), F.col("checked_at")
    )
    columns = ["checked_at", "table_name", "last_loaded_at", "age_micros", "status"]
    results_table.replace_where(
        in_check_times & F.col("table_name").isin(*rules), results.select(*columns)
    )
    return results_table.read()


def _timestamp_array_literal(timestamps: list[datetime]) -> Column:
    """Build a constant timestamp array without a JVM call per element."""
    return F.split(F.lit(",".join(map(str, timestamps))), ",").cast(
        "array<timestamp_ntz>"
    )


def _evaluate_freshness(
    df: DataFrame, rule: FreshnessRule, check_times: list[datetime]
) -> DataFrame:
    arrival_col = "_landed_at" if "_landed_at" in df.columns else rule.stamp
    df = df.select(
        F.col(arrival_col).alias("seen_at"), F.col(rule.stamp).alias("stamp")
    ).dropna()
    # Binary search for the index of the first check at or after the row's arrival time.
    times_array = _timestamp_array_literal(check_times)
    check_index = F.col("check")
    df = df.withColumn("check", F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(check_times).bit_length()))):
        is_before_arrival = F.get(times_array, check_index + step - 1) < F.col(
            "seen_at"
        )
        df = df.withColumn(
            "check",
            F.when(is_before_arrival, check_index + step).otherwise(check_index),
        )

    checks_df = create_small_df(
        df.sparkSession, enumerate(check_times), "check int, checked_at timestamp_ntz"
    )
    latest_df = checks_df.join(
        df.groupBy(check_index).agg(F.max("stamp").alias("stamp")), "check", "left"
    )
    # The unpartitioned window is safe because there is only one row per check.
    last_loaded_df = latest_df.withColumn(
        "last_loaded_at", F.max("stamp").over(Window.orderBy(check_index))
    )
    age = micros_between(F.col("last_loaded_at"), F.col("checked_at"))
    return last_loaded_df.withColumns(
        {"age_micros": age, "status": rule.limits.status(age)}
    )


def find_freshness_breaches(
    tables: Tables, thresholds: FreshnessThresholds = FreshnessThresholds()
) -> DataFrame:
    """Return the gaps between a table's consecutive syncs that exceeded a freshness threshold."""
    synced_at = F.col("_synced_at").alias("gap_end")
    sync_times = union_with_source_label(
        {name: df.select(synced_at).dropna() for name, df in tables.items()}
    )
    syncs = sync_times.groupBy("table_name", "gap_end").agg(
        F.count("*").alias("rows_at_end")
    )
    ordered_syncs = Ordered.split(syncs, ["table_name"], ["gap_end"])
    gap_micros = micros_between(F.col("gap_start"), F.col("gap_end"))
    gaps = ordered_syncs.scan(gap_start=last_before(F.col("gap_end"))).rows.select(
        "table_name",
        "gap_start",
        "gap_end",
        gap_micros.alias("gap_micros"),
        thresholds.status(gap_micros).alias("status"),
        "rows_at_end",
    )
    return gaps.where(F.col("gap_start").isNotNull() & (F.col("status") != "pass"))


def detect_volume_anomalies(
    df: DataFrame,
    baseline_days: int = 28,
    high_ratio: float = 2.0,
    low_ratio: float = 0.25,
) -> DataFrame:
    """Classify each day's landed row count against the trailing median, including empty days."""
    load_date = F.col("load_date")
    rows_landed = F.col("rows_landed")
    baseline = F.col("usual_rows")
    counts = df.groupBy(F.to_date("_landed_at").alias("load_date")).count()
    date_range = counts.agg(
        F.sequence(F.min(load_date), F.max(load_date)).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("load_date"))
    daily_counts = date_spine.join(counts, "load_date", "left").fillna(0)

    # Fan out each day's count to that day and to the later days whose baseline includes it.
    day_offset, count = F.col("ahead"), F.col("count")
    exploded_df = daily_counts.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    has_baseline = F.count("*") > baseline_days
    daily_stats = exploded_df.groupBy(
        F.date_add(load_date, day_offset).alias("load_date")
    ).agg(
        F.max(F.when(day_offset == 0, count)).alias("rows_landed"),
        F.when(has_baseline, F.median(F.when(day_offset > 0, count))).alias(
            "usual_rows"
        ),
    )
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(rows_landed > baseline * high_ratio, "high")
        .when(rows_landed < baseline * low_ratio, "low")
        .otherwise("normal")
    )
    return daily_stats.where(rows_landed.isNotNull()).withColumn("status", status)
