"""Helpers for intermediate tables, size-aware broadcasts and document keys."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.runtime import new_scratch_path

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def intermediate_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a shared scratch directory and reads it back.

    These tables survive executor loss. The directory is deleted when the context exits, so any
    result needed afterwards must be checkpointed.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = count()

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def broadcast_if_small(rows: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if `rows` fits in `BROADCAST_BYTES`, to avoid a shuffle in joins.

    Estimating the size scans `rows`, so it should already be materialized. `variable_bytes` is the
    size of a row's strings and arrays.
    """
    estimated_bytes = (
        rows.agg(F.sum(F.lit(_ROW_BYTES).cast("long") + variable_bytes)).first()[0] or 0
    )
    return F.broadcast(rows) if estimated_bytes <= BROADCAST_BYTES else rows


def estimate_num_shards(texts: DataFrame, column: str, shard_bytes: int) -> int:
    """Return the shard count for about `shard_bytes` of text each, with at least one per core."""
    total_bytes = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / shard_bytes),
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id and distinguishes documents with duplicate or null ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def unused_column_name(rows: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that doesn't collide with existing or reserved names."""
    used_names = {name.lower() for name in (*rows.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_working_{suffix}") not in used_names
    )
