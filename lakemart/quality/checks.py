"""Declarative data quality checks. A check passes if it finds no violations."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import quoted
from lakemart.operators.joins import lookup_join, union_all
from lakemart.operators.key_set import KeySet
from lakemart.runtime import (
    checkpoint,
    get_cached_row_count,
    create_small_df,
    estimate_num_partitions,
)
from lakemart.star import Tables


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    name: ClassVar[str] = "not_null"
    table: str
    column: str

    def offenders(self, tables: Tables) -> DataFrame:
        """Return the rows where the column is null."""
        return tables[self.table].where(F.isnull(self.column))


@dataclass(frozen=True)
class Unique:
    """Check that a column contains no duplicates. Nulls are ignored."""

    name: ClassVar[str] = "unique"
    # Each duplicated value counts as one failure, however often it occurs.
    failures: ClassVar[str] = "1"
    table: str
    column: str

    def bad_values(self, tables: Tables) -> DataFrame:
        """Return the duplicated values and their `occurrences`.

        Key values are nearly all distinct, so map-side aggregation would only waste memory.
        Repartition first, using enough partitions to keep each task's aggregation state small.
        """
        df = tables[self.table]
        values = _select_non_null_values(df, self.column).repartition(
            estimate_num_partitions(df), "value"
        )
        counts = values.groupBy("value").count()
        return counts.where("count > 1").toDF(self.column, "occurrences")


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity: each value must exist in the parent column. Nulls are ignored."""

    name: ClassVar[str] = "relationships"
    # Each orphan row counts as one failure.
    failures: ClassVar[str] = "occurrences"
    table: str
    column: str
    parent_table: str
    parent_column: str

    def offenders(self, tables: Tables) -> DataFrame:
        """Return the rows whose foreign key is missing from the parent table."""
        orphan_keys = KeySet(checkpoint(self.bad_values(tables)), self.column)
        return orphan_keys.matching(tables[self.table])

    def bad_values(self, tables: Tables) -> DataFrame:
        """Return the foreign key values missing from the parent table and their `occurrences`."""
        child_keys = _select_non_null_values(
            tables[self.table], self.column
        ).selectExpr("*", "false AS known")
        parent_keys = _select_non_null_values(
            tables[self.parent_table], self.parent_column
        ).selectExpr("*", "true")
        # A single aggregation over the union replaces two aggregations and a join.
        grouped = child_keys.union(parent_keys).groupBy("value")
        counts = grouped.agg(F.expr("count(*)"), F.expr("bool_or(known) AS known"))
        return counts.where("NOT known").drop("known").toDF(self.column, "occurrences")


Check = NotNull | Unique | Relationship


def _select_non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(f"{quoted(column)} AS value").where("value IS NOT NULL")


def _select_shared_scan_checks(
    tables: Tables, table: str, checks: Sequence[Check]
) -> dict[int, Relationship]:
    """Return the table's relationship checks that can share one scan, keyed by check index.

    Each task holds one count per value, and a shared scan makes those entries wider. The selected
    checks' parent tables are therefore limited to a combined half of the row count of the largest
    parent, whose check runs separately.
    """
    fk_checks = {
        i: c
        for i, c in enumerate(checks)
        if isinstance(c, Relationship) and c.table == table
    }
    if len(fk_checks) < 3:
        return {}
    parent_sizes = {
        index: get_cached_row_count(tables[check.parent_table])
        for index, check in fk_checks.items()
    }
    *smaller, largest = sorted(fk_checks, key=parent_sizes.get)
    cumulative_sizes = accumulate(map(parent_sizes.get, smaller))
    shared_checks = {
        i: fk_checks[i]
        for i, total in zip(smaller, cumulative_sizes)
        if 2 * total <= parent_sizes[largest]
    }
    return shared_checks if len(shared_checks) > 1 else {}


def _count_orphans(
    tables: Tables, table: str, fk_checks: Mapping[int, Relationship]
) -> DataFrame:
    """Return one row per orphan key, with its check index (`number`) and row count (`failures`)."""
    aliases = {index: f"value_{index}" for index in fk_checks}
    fk_exprs = (
        f"{quoted(check.column)} AS {aliases[index]}"
        for index, check in fk_checks.items()
    )
    key_dfs = [tables[table].selectExpr(*fk_exprs, "false AS known")]
    for index, check in fk_checks.items():
        parent_keys = _select_non_null_values(
            tables[check.parent_table], check.parent_column
        )
        key_dfs.append(
            parent_keys.selectExpr(f"value AS {aliases[index]}", "true AS known")
        )
    grouped = union_all(key_dfs).groupingSets(
        [[alias] for alias in aliases.values()], *aliases.values()
    )
    counts = grouped.agg(
        F.expr("count(*) AS failures"), F.expr("bool_or(known) AS known")
    )
    check_index = F.coalesce(
        *(F.when(F.isnotnull(alias), index) for index, alias in aliases.items())
    )
    return (
        counts.where("NOT known")
        .select(check_index.alias("number"), "failures")
        .dropna()
    )


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each check's failure count and status. A failing check doesn't stop the others.

    A table's null checks share one scan, which skips Parquet data that has no nulls. Relationship
    checks aggregate before the shuffle, so a hot key is shuffled as a single count, and those with
    smaller parent tables also share a scan.
    """
    null_predicates = defaultdict(dict)
    failure_dfs = []
    shared_indices = set()
    for table in dict.fromkeys(check.table for check in checks):
        if fk_checks := _select_shared_scan_checks(tables, table, checks):
            failure_dfs.append(_count_orphans(tables, table, fk_checks))
            shared_indices.update(fk_checks)
    for index, check in enumerate(checks):
        if isinstance(check, NotNull):
            null_predicates[check.table][index] = f"{quoted(check.column)} IS NULL"
        elif index not in shared_indices:
            invalid_df = check.bad_values(tables)
            failure_dfs.append(
                invalid_df.selectExpr(
                    f"{index} AS number", f"{check.failures} AS failures"
                )
            )
    for table, predicates in null_predicates.items():
        map_entries = ", ".join(
            f"{index}, int({predicate})" for index, predicate in predicates.items()
        )
        rows_with_nulls = tables[table].where(" OR ".join(predicates.values()))
        failure_dfs.append(
            rows_with_nulls.selectExpr(
                f"explode(map({map_entries})) AS (number, failures)"
            )
        )

    failure_counts = (
        union_all(failure_dfs)
        .groupBy("number")
        .agg(F.sum("failures").alias("failures"))
    )
    checks_df = create_small_df(
        failure_counts.sparkSession,
        [
            (index, check.table, check.column, check.name)
            for index, check in enumerate(checks)
        ],
        "number int, table_name string, column_name string, check_name string",
    )
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    results = checks_df.join(failure_counts, "number", "left").drop("number").fillna(0)
    return results.withColumn("status", status)


def with_failure_reasons(
    tables: Tables, table: str, checks: Sequence[Check]
) -> DataFrame:
    """Add `reasons`: each row's failed checks as `<check>:<column>`, sorted and comma-separated."""
    df, failure_conditions = tables[table], {}
    columns = df.columns
    for index, check in enumerate(check for check in checks if check.table == table):
        if isinstance(check, NotNull):
            is_invalid = F.isnull(check.column)
        else:
            invalid_df = check.bad_values(tables).withColumnRenamed(
                "occurrences", f"_bad_{index}"
            )
            df = lookup_join(df, invalid_df, [check.column], "left")
            is_invalid = F.isnotnull(f"_bad_{index}")
        failure_conditions[f"{check.name}:{check.column}"] = is_invalid
    reasons = F.concat_ws(
        ",",
        *(
            F.when(failure_conditions[reason], reason)
            for reason in sorted(failure_conditions)
        ),
    )
    return df.select(*columns, reasons.alias("reasons"))
