"""Upsert by key, with schema change validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakemart.operators.key_set import KeySet


class SchemaChangeError(ValueError):
    """Raised when a batch's schema differs from the target's."""

    def __init__(self, changes: dict[str, str]):
        super().__init__(changes)
        self.changes = changes

    def __str__(self) -> str:
        details = ", ".join(
            f"{name} ({change})" for name, change in self.changes.items()
        )
        return f"The batch's columns differ from the target's: {details}"


def validate_same_columns(target: StructType, batch: StructType) -> None:
    """Raise on added, removed or retyped columns. Column order and nullability are ignored."""
    old_types, new_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (target, batch)
    )
    changes = {name: "added" for name in new_types if name not in old_types}
    for name, old_type in old_types.items():
        if name not in new_types:
            changes[name] = "removed"
        elif new_types[name] != old_type:
            changes[name] = f"retyped from {old_type} to {new_types[name]}"
    if changes:
        raise SchemaChangeError(changes)


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop the target rows whose key is in the batch, then append the whole batch.

    The batch is not deduplicated, and a null key never matches a target row.
    """
    validate_same_columns(target.schema, batch.schema)
    return KeySet(batch, key).others(target).unionByName(batch)
