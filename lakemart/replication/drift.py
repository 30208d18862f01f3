"""Detect and repair drift left by key-based incremental replication, without a full reload.

Updates, deletes and late-arriving rows at or below the watermark are missed by incremental syncs.
Source and replica are each aggregated to a row count and a checksum per key range before any
shuffle. Row-level checksums are then compared within the mismatched ranges, and only the rows that
differ are deleted or copied.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import column
from lakemart.operators.key_set import KeySet
from lakemart.operators.marks import (
    INGESTION_TIME,
    NoIncrementalKeyError,
    get_incremental_key,
    is_above_watermark,
    with_ingestion_time,
)
from lakemart.replication.endpoints import SYSTEM_TABLES, Source, list_replicated_tables
from lakemart.replication.report import (
    IN_SYNC,
    NO_KEY,
    REPAIRED,
    CopyResult,
    for_each_table,
)
from lakemart.runtime import checkpoint
from lakemart.sources.batch_lake import BatchLake
from lakemart.sources.tables import TableFolder

# Each range spans 2^16 consecutive keys.
RANGE_BITS = 16
# The checksum Bloom filter is capped at 2^20 64-bit words, regardless of how many rows differ.
SIEVE_BITS = 20


def has_same_rows(source: DataFrame, replica: DataFrame) -> bool:
    """Return whether the replica has the same columns and, by checksum, rows as the source."""
    if {*source.columns, INGESTION_TIME} != {*replica.columns, INGESTION_TIME}:
        return False
    return _find_mismatched_groups(source, replica).isEmpty()


def find_drifted_ranges(
    source: DataFrame, replica: DataFrame, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Return the mismatched key ranges (`first_key` to `last_key`) with both sides' row counts.

    Only source columns are compared. Duplicates are counted, and null keys form their own range.
    """
    drifted_ranges = _find_mismatched_groups(
        source, replica, first_key=_range_start(source, range_bits)
    )
    last_key = (F.col("first_key") + (2**range_bits - 1)).alias("last_key")
    return drifted_ranges.select("first_key", last_key, "source_rows", "replica_rows")


def repair(
    source: Source,
    lake: BatchLake,
    target: TableFolder,
    run_at: datetime,
    exclude: Collection[str] = SYSTEM_TABLES,
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Resync each target table with its source up to the target's watermark, and return a report.

    Missing rows are copied directly from the source with `run_at` as their ingestion time. The
    repaired table is first snapshotted to the lake, so later loads cannot reintroduce stale rows.
    Rows above the watermark, tables missing from the target and tables without a numeric key are
    left to the next sync.
    """

    def repair_table(name: str) -> CopyResult:
        replica = target.table(name)
        try:
            watermark = replica.mark()
        except NoIncrementalKeyError:
            return CopyResult(NO_KEY)
        if watermark is None:
            return CopyResult(IN_SYNC)
        source_df = source.read(name)
        replica_df = replica.read()
        expected_df = source_df.where(
            ~is_above_watermark(source_df, watermark).eqNullSafe(True)
        )
        mismatches = checkpoint(
            _find_mismatched_checksums(expected_df, replica_df, range_bits)
        )
        if mismatches.isEmpty():
            return CopyResult(IN_SYNC, mark=watermark)

        stale_keys = KeySet(mismatches, "checksum", _checksum(expected_df))
        candidates = (
            expected_df
            if stale_keys.is_small
            else _apply_bloom_filter(expected_df, mismatches, _checksum(expected_df))
        )
        rows_to_copy = checkpoint(stale_keys.matching(candidates))
        batch_label = None
        # Most mismatched rows are usually absent from the replica, so far fewer need deleting.
        stale_keys = stale_keys.narrowed_to(
            _apply_bloom_filter(replica_df, mismatches, _checksum(expected_df))
        )
        if lake.holds(name):
            unchanged_df = stale_keys.others(replica_df).select(
                *map(column, expected_df.columns)
            )
            # Pending lake rows above the watermark may also be stale, so they get re-extracted.
            batch_label = lake.write_snapshot(
                name, unchanged_df.union(rows_to_copy), run_at
            ).label
        replica.replace_keys(stale_keys, with_ingestion_time(rows_to_copy, run_at))
        return CopyResult(REPAIRED, batch_label, rows_to_copy.count(), replica.mark())

    tables = [
        name
        for name in list_replicated_tables(source, exclude)
        if target.table(name).exists()
    ]
    return for_each_table(target.spark, tables, repair_table, run_at)


def _find_mismatched_checksums(
    source: DataFrame, replica: DataFrame, range_bits: int
) -> DataFrame:
    """Return the `checksum` of each row whose count differs between source and replica."""
    drifted_ranges = checkpoint(find_drifted_ranges(source, replica, range_bits))
    # Ranges start at even keys, so an odd value is a safe sentinel for the null-key range.
    range_start = F.coalesce(_range_start(source, range_bits), F.lit(1))
    range_keys = KeySet(
        drifted_ranges.fillna(1, ["first_key"]), "first_key", range_start
    )
    group_cols = {"first_key": range_start, "checksum": _checksum(source)}
    return _find_mismatched_groups(
        range_keys.matching(source), range_keys.matching(replica), **group_cols
    )


def _apply_bloom_filter(
    rows: DataFrame, mismatches: DataFrame, checksum: Column
) -> DataFrame:
    """Keep the rows whose `checksum` may be in `mismatches`, without shuffling `rows`.

    Each mismatched checksum sets two bits of one word in a broadcast Bloom filter. As the filter
    fills up, more false positives pass through to the exact join.
    """

    def word_index(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - SIEVE_BITS)

    def bit_mask(value: Column) -> Column:
        positions = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions
        )
        return first_bit.bitwiseOR(second_bit)

    checksum_col = F.col("checksum")
    bloom_filter = mismatches.groupBy(word_index(checksum_col).alias("_word")).agg(
        F.bit_or(bit_mask(checksum_col)).alias("_bits")
    )
    has_bits = F.col("_bits").bitwiseAND(bit_mask(checksum)) == bit_mask(checksum)
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index(checksum) == F.col("_word")) & has_bits,
        "semi",
    )


def _find_mismatched_groups(
    source: DataFrame, replica: DataFrame, **group_cols: Column
) -> DataFrame:
    """Return the groups whose row counts or checksum sums differ between source and replica."""
    projection = [value.alias(name) for name, value in group_cols.items()]
    projection.append(_checksum(source).cast("decimal(20,0)").alias("term"))
    source_checksums = source.select(*projection, F.lit(1).alias("sign"))
    replica_checksums = replica.select(*projection, F.lit(-1).alias("sign"))
    totals = (
        source_checksums.union(replica_checksums)
        .groupBy(*group_cols)
        .agg(
            F.count_if(F.col("sign") > 0).alias("source_rows"),
            F.count_if(F.col("sign") < 0).alias("replica_rows"),
            F.sum(F.col("term") * F.col("sign")).alias("difference"),
        )
    )
    return totals.where("source_rows != replica_rows OR difference != 0")


def _checksum(source: DataFrame) -> Column:
    """Build a row hash over the source's columns, cast to the source's types."""
    values = [column(field.name).try_cast(field.dataType) for field in source.schema]
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(*values, *map(F.isnull, values))


def _range_start(rows: DataFrame, range_bits: int) -> Column:
    key = column(get_incremental_key(rows)).try_cast("bigint")
    return F.shiftleft(F.shiftright(key, range_bits), range_bits)
