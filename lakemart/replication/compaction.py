"""Compact a table's small CSV files into a single typed, columnar table."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.functions.columns import column
from lakemart.functions.times import month_start
from lakemart.runtime import cached, run_concurrently
from lakemart.sources.csv_records import parse_typed_records
from lakemart.sources.tables import TableFolder


def compact(
    files: DataFrame,
    table: str,
    schema: StructType,
    date_column: str,
    output: TableFolder,
) -> DataFrame:
    """Write each key's distinct valid records from the latest file that contains the key.

    Overwrites `table` in `output`, partitioned by the month of `date_column`. Malformed records
    and those with a null key overwrite `<table>_quarantine`. The CSV files are not modified.
    """
    key = column(schema[0].name)
    compacted = output.table(table, split_by=["month_start"])
    with cached(parse_typed_records(files, table, schema)) as records:
        reject_reason = F.when(F.col("is_bad"), "bad_record").when(
            key.isNull(), "null_key"
        )
        rejected_df = records.select(
            "file_path", "record", reject_reason.alias("reason")
        ).dropna()
        # Spark also applies the rank limit before the shuffle, which reduces skew from hot keys.
        newest_first = Window.partitionBy(key).orderBy(
            F.desc("modified_at"), F.desc("file_path")
        )
        deduplicated_df = (
            records.where(reject_reason.isNull())
            .withColumn("_rank", F.rank().over(newest_first))
            .where(F.col("_rank") == 1)
            .select(*map(column, schema.names), "file_path")
            .distinct()
            .withColumn("month_start", month_start(column(date_column)))
        )
        writes = [
            partial(compacted.replace, deduplicated_df),
            partial(output.table(f"{table}_quarantine").replace, rejected_df),
        ]
        run_concurrently(output.spark, writes)
    return compacted.read().drop("month_start")
