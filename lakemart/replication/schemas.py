"""Declared schemas for tables that external systems deliver to the lake, key column first."""

from pyspark.sql.types import StructType

# The raw table that holds the delivered files, one per row.
LAKE_FILES = "lake_files"

_DECLARED_COLUMNS = {
    "payments": (
        "payment_id bigint, paid_on date, amount decimal(18,2), instalments int, voucher string"
    ),
    "shipments": (
        "shipment_id bigint, shipped_at timestamp_ntz, parcels int, weight_kg double, "
        "express boolean, country string, depot string"
    ),
    "tickets": (
        "ticket_id bigint, opened_at timestamp_ntz, priority int, subject string, body string"
    ),
    "coupons": "coupon_id bigint, code string",
    "depots.v2": "depot_id bigint, depot_name string",
}


def get_declared_schemas() -> dict[str, StructType]:
    """Return each table's schema. Parsing the DDL requires an active SparkSession."""
    return {table: StructType.fromDDL(ddl) for table, ddl in _DECLARED_COLUMNS.items()}
