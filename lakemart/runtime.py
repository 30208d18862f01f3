"""SparkSession setup, shared scratch storage and common execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 12
SMALL_BYTES_PER_CORE = 4 << 20
ROWS_PER_TASK = 400_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat the same plans for each table and batch, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` add to or override them."""
    builder = SparkSession.builder.appName("lakemart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakemart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage. It isn't cleaned up, as results are read lazily."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], object], **aggregates: Column
) -> dict[str, int | None]:
    """Write `rows` and return aggregates observed during the write, avoiding a second pass."""
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return observation.get


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning any rows."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    return estimate_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def repartition_if_small(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_bytes(rows) >= parallelism * SMALL_BYTES_PER_CORE:
        return rows
    return rows.repartition(parallelism, *columns)


def get_cached_row_count(rows: DataFrame) -> int:
    """Return the row count for sizing decisions, computed once per DataFrame."""
    if rows not in _row_counts:
        _row_counts[rows] = rows.count()
    return _row_counts[rows]


def estimate_num_partitions(rows: DataFrame, growth: int = 1) -> int:
    """Return a partition count that bounds rows per task when each row expands to `growth` rows.

    This triggers a count, so `rows` should already be materialized.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, -(-get_cached_row_count(rows) * growth // ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that small tables don't leave the cluster idle.

    Results are returned in the order of `jobs`. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job report. `columns` is DDL."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
