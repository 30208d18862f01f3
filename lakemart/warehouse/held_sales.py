"""Holding sales back until their customer, product and salesperson have all arrived."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.operators.changes import get_current_members
from lakemart.operators.joins import count_matches, union_all
from lakemart.runtime import run_concurrently
from lakemart.sources.tables import TableFolder
from lakemart.star import MEMBER_DIMENSIONS, RAW_SALES, SALE_COLUMNS, Tables
from lakemart.warehouse.deliveries import (
    has_processed_run,
    last_run,
    build_run_metadata,
    get_incremental_batch,
)


class HeldSales:
    """A fact table without orphaned keys, plus a holding table for sales with missing dimensions.

    Each run first commits a hold or release decision for every candidate row in a single write.
    Both tables are derived from those decisions, so the next run can complete an interrupted one
    regardless of what has arrived since.
    """

    def __init__(self, warehouse: TableFolder):
        self.released = warehouse.table("released_sales")
        self.held = warehouse.table("held_sales")
        self._decisions = warehouse.table("release_decisions", split_by=["is_held"])

    def read(self) -> DataFrame:
        """Return all processed sales, with `first_seen_at` and `released_at` or `waiting_for`."""
        return union_all([self.released.read(), self.held.read()])

    def run(self, raw: Tables, run_at: datetime) -> None:
        """Check new and held sales against the dimension feeds. Repeating a run is a no-op."""
        self._carry_out()
        if has_processed_run(self._decisions, run_at):
            return
        new_sales, metadata = get_incremental_batch(
            raw[RAW_SALES], self._decisions, run_at
        )
        candidates = new_sales.select(
            *SALE_COLUMNS, timestamp_ntz_literal(run_at).alias("first_seen_at")
        )
        if self.held.exists():
            candidates = candidates.union(self.held.read().select(*candidates.columns))

        members = {
            d.key: get_current_members(
                raw[d.feed].select(d.key, "change_id", "_deleted"), d.key
            )
            for d in MEMBER_DIMENSIONS
        }
        missing = (
            F.when(F.col(f"{d.key}_matches") == 0, d.name) for d in MEMBER_DIMENSIONS
        )
        waiting_for = F.concat_ws(",", *missing)
        decisions = count_matches(candidates, members).select(
            *candidates.columns,
            waiting_for.alias("waiting_for"),
            (waiting_for != "").alias("is_held"),
        )
        self._decisions.replace(decisions, **metadata)
        self._carry_out()

    def _carry_out(self) -> None:
        run_at = last_run(self._decisions)
        if run_at is None:
            return
        decisions = self._decisions.read()
        metadata = build_run_metadata(run_at)
        held = decisions.where("is_held").drop("is_held")
        released = decisions.where("NOT is_held").drop("is_held", "waiting_for")
        released = released.withColumn("released_at", timestamp_ntz_literal(run_at))
        writes = {
            self.released: partial(self.released.append, released, **metadata),
            self.held: partial(self.held.replace, held, **metadata),
        }
        pending = [
            write
            for table, write in writes.items()
            if not has_processed_run(table, run_at)
        ]
        run_concurrently(decisions.sparkSession, pending)
