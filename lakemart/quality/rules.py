"""The twenty data quality checks for the sales star schema."""

from collections.abc import Mapping

from lakemart.quality.checks import Check, NotNull, Relationship, Unique
from lakemart.star import DIMENSIONS, FACT, RAW_SALES, SALE_COLUMNS


def build_star_checks(
    fact_table: str, dimension_keys: Mapping[str, str]
) -> tuple[Check, ...]:
    """Build the checks for a fact table and its dimensions, given as a table-to-key mapping.

    Keys must be unique and non-null, the other fact columns non-null, and foreign keys valid.
    """
    return (
        Unique(fact_table, "sales_id"),
        *(NotNull(fact_table, column) for column in SALE_COLUMNS),
        *(
            Relationship(fact_table, key, table, key)
            for table, key in dimension_keys.items()
        ),
        *(
            check(table, key)
            for table, key in dimension_keys.items()
            for check in (Unique, NotNull)
        ),
    )


RAW_CHECKS = build_star_checks(
    RAW_SALES, {dim.raw_table: dim.key for dim in DIMENSIONS}
)
WAREHOUSE_CHECKS = build_star_checks(FACT, {dim.table: dim.key for dim in DIMENSIONS})
