"""Lake file path parsing: `t/t.csv` is a snapshot and `t/t_<time>.csv` is an incremental batch."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_stem(path: Column) -> Column:
    """Return the file name without its final extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def table_from_path(path: Column) -> Column:
    """Return a file's table name: its top-level folder, or its stem if the path has no folder."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise(
        file_stem(path)
    )


def batch_label(table: Column, batch_time: Column) -> Column:
    """Format a batch label as `<table>_<yyyyMMddHHmmss>`."""
    truncated_time = F.substring_index(batch_time.cast("string"), ".", 1)
    return F.concat(table, F.lit("_"), F.translate(truncated_time, "-: ", ""))


def parse_batch_time(table: Column, label: Column) -> Column:
    """Parse a label's timestamp, returning null unless it is a valid `batch_label` for `table`."""
    digits = F.regexp_substr(label, F.lit(r"(?!0000)[0-9]{14}\z"))
    timestamp_str = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    batch_time = timestamp_str.try_cast("timestamp_ntz")
    return F.when(label == F.concat(table, F.lit("_"), digits), batch_time)
