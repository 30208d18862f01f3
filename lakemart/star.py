"""Table and column names of the sales star schema, in the raw layer and the warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

RAW_SALES = "salesfact"
FACT = "factsales"
CURRENCY_LOOKUP = "country_currency"

SALE_COLUMNS = (
    "sales_id",
    "customer_id",
    "product_id",
    "salesperson_id",
    "date",
    "quantity",
    "total_amount",
)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension. `key` names both its key column and the fact's foreign key."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def name_column(self) -> str:
        return f"{self.name}_name"

    @property
    def raw_table(self) -> str:
        return f"dim{self.name}"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def feed(self) -> str:
        return f"{self.name}_feed"

    @property
    def history_table(self) -> str:
        return f"scd_{self.raw_table}"


CUSTOMER = Dimension("customer", "customer_id", ("customer_name", "country"))
PRODUCT = Dimension("product", "product_id", ("product_name", "category", "price"))
SALESPERSON = Dimension("salesperson", "salesperson_id", ("salesperson_name", "region"))
CALENDAR = Dimension("date", "date", ("year", "month", "day"))

# Unlike the calendar, these dimensions have a name column, a change feed and an SCD2 history.
MEMBER_DIMENSIONS = (CUSTOMER, PRODUCT, SALESPERSON)
DIMENSIONS = (*MEMBER_DIMENSIONS, CALENDAR)

RAW_STAR = (RAW_SALES, *(dimension.raw_table for dimension in DIMENSIONS))
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT)
# Append-only tables in which every row has a landing timestamp.
DELIVERED_TABLES = (RAW_SALES, *(dimension.feed for dimension in MEMBER_DIMENSIONS))


def get_raw_dimensions(raw: Tables) -> dict[str, DataFrame]:
    """Return the four raw dimensions, keyed by the column that joins each to the sales fact."""
    return {dimension.key: raw[dimension.raw_table] for dimension in DIMENSIONS}
