"""A content-addressed archive of WARC records.

Payloads are deduplicated and addressed by their SHA-256 digest. Each record's exact header is
stored separately with that address, so a join reconstructs the original records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.execution import broadcast_if_small
from lakemart.runtime import checkpoint
from lakemart.sources.tables import TableFolder


class Archive:
    """A folder with `headers` and `payloads` tables. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        tables = TableFolder(spark, folder)
        self.headers = tables.table("headers")
        self.payloads = tables.table("payloads")

    def add(self, records: DataFrame) -> None:
        """Append records with `header` and `payload` columns. The input is scanned more than once.

        Duplicate records are preserved, null payloads are treated as empty, and other columns are
        ignored. Payloads are written first, so an interrupted run leaves no orphaned headers and
        can be retried.
        """
        payload = F.col("payload")
        # Empty payloads get a null address, which avoids key skew from WARC revisit records.
        address = F.when(F.length(payload) > 0, _address(payload)).alias("address")
        headers = checkpoint(records.select("header", address))

        refs = headers.dropna(subset="address").select(
            "address", F.lit(False).alias("stored")
        )
        if self.payloads.exists():
            existing = self.payloads.read().select(
                "address", F.lit(True).alias("stored")
            )
            refs = refs.union(existing.join(refs, "address", "left_semi"))
        ref_counts = refs.groupBy("address").agg(
            F.count("*").alias("uses"), F.max("stored").alias("stored")
        )
        duplicate_keys = broadcast_if_small(
            checkpoint(ref_counts.where("uses > 1").drop("uses")), 32
        )

        payloads = records.select(address, payload).where(F.length(payload) > 0)
        duplicate_payloads = payloads.join(
            duplicate_keys.where("NOT stored"), "address", "left_semi"
        )
        unique_payloads = payloads.join(duplicate_keys, "address", "left_anti")
        self.payloads.append(
            unique_payloads.union(_deduplicate_payloads(duplicate_payloads))
        )
        self.headers.append(headers)

    def records(self) -> DataFrame:
        """Return all archived records. A missing or corrupt payload raises an error."""
        headers = self.headers.read()
        address = F.col("address")
        payload = F.col("payload")
        error_msg = F.concat(F.lit("The archive has lost the payload "), F.hex(address))
        verified = F.when(_address(payload) == address, payload).otherwise(
            F.raise_error(error_msg)
        )
        non_empty = headers.where(address.isNotNull()).join(
            self.payloads.read(), "address", "left"
        )
        empty = headers.where(address.isNull()).select(
            "header", F.lit(b"").alias("payload")
        )
        return non_empty.select("header", verified.alias("payload")).union(empty)


def _address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _deduplicate_payloads(df: DataFrame) -> DataFrame:
    """Keep one payload per address, raising an error on a hash collision."""
    error_msg = F.concat(F.lit("Different payloads have the digest "), F.hex("address"))
    verified = F.when(F.min("payload") == F.max("payload"), F.min("payload"))
    return df.groupBy("address").agg(
        verified.otherwise(F.raise_error(error_msg)).alias("payload")
    )
