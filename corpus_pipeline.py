"""Corpus preprocessing: toxicity filtering, deduplication, decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import sentence_pieces
from lakemart.llm.decontamination import drop_contaminated
from lakemart.llm.execution import unused_column_name
from lakemart.llm.jaccard_join import drop_near_duplicates
from lakemart.llm.line_dedup import dedup_lines
from lakemart.llm.queries import PIECE_MODEL
from lakemart.llm.toxicity import drop_toxic, fit_from_labels
from lakemart.runtime import new_scratch_path
from lakemart.sources.raw import RawTables


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the documents marked toxic in `labels` and drop those it flags.

    Null and empty texts are kept. If no document is labeled toxic, nothing is dropped.
    """
    return drop_toxic(docs, fit_from_labels(docs, RawTables(spark, sf_dir)["labels"]))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, updating `n_chars` for changed texts.

    Documents with no lines left are dropped. Texts that were already null or blank are kept.
    """
    removed_col = unused_column_name(docs)
    changed = F.size(removed_col) > 0
    cleaned = dedup_lines(docs, removed_column=removed_col).where(
        ~changed | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Documents with no words or no id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Documents with no words are kept."""
    return drop_contaminated(docs, RawTables(spark, sf_dir)["benchmark"])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `decoded` text and `n_tokens`. Null text is treated as empty."""
    model = sentence_pieces.read_model(PIECE_MODEL)
    encoded = sentence_pieces.encode(docs, model, with_decoded=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = RawTables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
