"""Filter a large table by the keys in a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import column
from lakemart.operators.joins import hashed, lookup_join
from lakemart.runtime import checkpoint

BROADCAST_BYTES = 32 << 20
MAX_LISTED_KEYS = 1_000
# Hash table overhead per key, in addition to its string length.
_ENTRY_BYTES = 16


class KeySet:
    """The non-null keys of a batch. The batch must return the same rows on every evaluation.

    Keys totalling less than `BROADCAST_BYTES` are broadcast to avoid shuffling the table. The
    table's join key is the column named `key`, unless `key_expr` derives it from other columns.
    """

    def __init__(self, batch: DataFrame, key: str, key_expr: Column | None = None):
        self._key = column(key) if key_expr is None else key_expr
        keys = batch.select(column(key).alias("_key")).where("_key IS NOT NULL")
        size_expr = f"sum(octet_length(string(_key)) + {_ENTRY_BYTES})"
        size, *bounds = keys.selectExpr(
            size_expr, "string(min(_key))", "string(max(_key))"
        ).first()
        self.is_small = (size or 0) < BROADCAST_BYTES
        self._keys = F.broadcast(keys) if self.is_small else hashed(keys.distinct())
        self._distinct = F.broadcast(keys.distinct()) if self.is_small else self._keys
        self._bounds = [F.lit(bound).cast(keys.schema[0].dataType) for bound in bounds]

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is in the set. A literal range filter enables row group pruning."""
        return self._join(rows.where(self._key.between(*self._bounds)), "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is null or not in the set."""
        return self._join(rows, "anti")

    def flagged(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, which is true if the row's key is in the set and null otherwise."""
        keys = self._distinct.withColumn(flag_column, F.lit(True))
        return lookup_join(
            rows.withColumn("_key", self._key), keys, ["_key"], "left"
        ).drop("_key")

    def narrowed_to(self, rows: DataFrame) -> "KeySet":
        """Restrict a large set to the keys in `rows`, which may make it small enough to broadcast.

        Most keys in a large batch are new. Filtering them out shuffles only keys, not full rows.
        """
        if self.is_small:
            return self
        matched_keys = self.matching(rows).select(self._key.alias("_key")).distinct()
        return KeySet(checkpoint(matched_keys), "_key", self._key)

    def taken_from(self, rows: DataFrame) -> "KeySet":
        """Build a new set from the given table rows, using the same key expression."""
        return KeySet(rows.select(self._key.alias("_key")), "_key", self._key)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            rows.withColumn("_key", self._key), self._keys, ["_key"], how
        ).drop("_key")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose string `key` appears in `keys_df`, which is usually small.

    Up to `MAX_LISTED_KEYS` keys are inlined in an IN predicate, which can be pushed down to skip
    files. Larger inputs use a semi join.
    """
    keys_df = keys_df.select(key)
    collected_keys = keys_df.take(MAX_LISTED_KEYS + 1)
    if len(collected_keys) > MAX_LISTED_KEYS:
        return lookup_join(rows, keys_df, [key], "semi")
    return rows.where(F.col(key).isin([value for (value,) in collected_keys]))
