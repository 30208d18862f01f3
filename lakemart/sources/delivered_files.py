"""List CSV files recursively and read them regardless of size.

`read_files` returns one row per file, but only populates `content` for small files.
`load_file_contents` reads large files line by line, one task per block, and returns each as
several rows: chunks of complete records, each starting with the file's header. Gzipped part files
from an extracted batch are always treated as large, since their uncompressed size is unknown.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import csv_text
from lakemart.operators.joins import lookup_join, union_all
from lakemart.operators.ordered import Ordered, last_before, sum_before
from lakemart.runtime import checkpoint
from lakemart.sources.batch_lake import BatchLake
from lakemart.sources.files import Folder

WHOLE_FILE_BYTES = 16 << 20
PIECE_BYTES = 512 << 10

_LISTING_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "{*.csv,part-*.csv.gz}",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Column holding the root folder of a large file that is not loaded yet; null for small files.
_UNREAD_IN = "_unread_in"


def read_files(
    spark: SparkSession, location: str, streaming: bool = False
) -> DataFrame:
    """Read CSV files recursively as relative `file_path`, `modified_at`, `size_bytes`, `content`.

    Path, time and size come from the file listing, so filtering on them skips reading other files.
    Extracted batches already superseded by a snapshot are excluded.
    """
    reader = (spark.readStream if streaming else spark.read).format("binaryFile")
    listing = (
        reader.options(**_LISTING_OPTIONS).schema(_BINARY_FILE_SCHEMA).load(location)
    )
    root = Folder(spark, location).qualified_path
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    files = listing.select(
        _relative_path(root).alias("file_path"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("content").cast("string"),
    )
    if superseded_batches := BatchLake(spark, location).retired_batches():
        files = files.where(
            ~F.substring_index("file_path", "/", 2).isin(superseded_batches)
        )
    max_bytes = min(
        WHOLE_FILE_BYTES, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )
    is_small = (F.col("size_bytes") <= max_bytes) & F.col("file_path").endswith(".csv")
    large_files = (
        files.where(~is_small).drop("content").withColumn(_UNREAD_IN, F.lit(root))
    )
    return union_all([files.where(is_small), large_files])


def load_file_contents(files: DataFrame) -> DataFrame:
    """Populate `content` for every file, splitting large files into one row per chunk."""
    if _UNREAD_IN not in files.columns:
        return files
    large_files = files.where(F.isnotnull(_UNREAD_IN)).drop("content")
    first_row = large_files.select(_UNREAD_IN).first()
    if first_row is None:
        return files.drop(_UNREAD_IN)
    chunks = large_files.join(
        _chunk_lines(_read_lines(large_files, first_row[_UNREAD_IN])),
        "file_path",
        "left",
    )
    return files.where(F.isnull(_UNREAD_IN)).unionByName(chunks).drop(_UNREAD_IN)


def _relative_path(root: str) -> Column:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root) + 2))


def _read_lines(files: DataFrame, root: str) -> Ordered:
    """Read large files as lines. Collecting paths is safe, as Spark already holds the listing."""
    paths = [path for (path,) in files.select("file_path").collect()]
    lines = files.sparkSession.read.text(root, lineSep="\n", **_LISTING_OPTIONS).select(
        _relative_path(root).alias("file_path"), "_metadata.file_block_start", "value"
    )
    lines = lines.where(F.col("file_path").isin(paths))
    lines = lines.withColumn("number", F.monotonically_increasing_id())
    return Ordered.split(lines, ["file_path"], ["file_block_start", "number"])


def _chunk_lines(lines: Ordered) -> DataFrame:
    """Group lines into chunks without splitting inside a quoted field."""
    line = F.col("value")
    # Each line either resets the quote state to a known value, preserves it or toggles it.
    opens_quote, stays_open = (
        csv_text.ends_in_quotes(line, in_quotes) for in_quotes in (False, True)
    )
    lines = lines.scan(
        flips=sum_before((opens_quote & ~stays_open).cast("int")),
        offset=sum_before(F.octet_length(line) + 1),
    )
    toggle_count = F.col("flips")
    lines = lines.scan(
        settled=last_before(
            F.when(opens_quote == stays_open, opens_quote.cast("int") + toggle_count)
        )
    )
    starts_record = (F.zeroifnull("settled") + toggle_count) % 2 == 0
    record_chunk_id = F.when(starts_record, F.floor(F.col("offset") / PIECE_BYTES))
    chunked_lines = lines.scan(earlier_piece=last_before(record_chunk_id)).rows

    content = F.col("content")
    chunk_id = F.col("piece")
    sorted_lines = F.sort_array(F.collect_list(F.struct("offset", line)))["value"]
    chunks = checkpoint(
        chunked_lines.groupBy(
            "file_path", F.coalesce(record_chunk_id, "earlier_piece").alias("piece")
        ).agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("content"))
    )
    first_header = F.min(
        F.struct(chunk_id, csv_text.extract_header(content).alias("header"))
    ).alias("first")
    headers = (
        chunks.where(csv_text.has_header(content))
        .groupBy("file_path")
        .agg(first_header)
    )
    header = F.when(chunk_id > F.col("first.piece"), F.col("first.header"))
    content_with_header = F.concat_ws("\n", header, content).alias("content")
    keep_chunk = F.coalesce(chunk_id >= F.col("first.piece"), chunk_id == 0)
    return (
        lookup_join(chunks, headers, ["file_path"], "left")
        .where(keep_chunk)
        .select("file_path", content_with_header)
    )
