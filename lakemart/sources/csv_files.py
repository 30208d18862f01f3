"""CSV readers and writers configured for lossless round trips.

Nulls are written as empty fields and empty strings as `""`. Spark's defaults would conflate the
two, trim whitespace and truncate timestamps to milliseconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemart.runtime import estimate_bytes

# Multiline CSV is not splittable, so keep each file small enough for a single task.
RECORDS_PER_FILE = 1_000_000
# CSV is several times larger than the stored source data, so only small tables stay uncompressed.
PLAIN_TABLE_BYTES = 16 << 20

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_DIALECT = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader replaces unquoted empty fields with `nullValue` and then treats every matching string
# as null, so the sentinel must not occur in the data. It is only written to single-column files,
# where nulls would otherwise be blank lines.
_NULL_SENTINEL = "null-6f1d3c0a9b7e4d52a8c4e07b51f29d63"


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with a header to a new directory.

    Files are gzipped (`part-*.csv.gz`) if the estimated input size exceeds `PLAIN_TABLE_BYTES`.
    """
    rows.write.options(
        **_DIALECT,
        **(_GZIP_OPTIONS if estimate_bytes(rows) > PLAIN_TABLE_BYTES else {}),
        nullValue=_NULL_SENTINEL if len(rows.columns) == 1 else "",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder)


def read_csv(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written by `write_csv`. A header mismatch or malformed value fails the job."""
    reader = spark.read.schema(schema).options(
        **_DIALECT,
        nullValue=_NULL_SENTINEL,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(list(folders))


def read_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a manually maintained CSV seed file, such as a spreadsheet export.

    Accepts a byte-order mark and LF or CRLF line endings. Empty fields become null. The header
    must match the schema's column names in order, case-insensitively.
    """
    reader = spark.read.schema(schema).options(
        header=True, escape='"', multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)
