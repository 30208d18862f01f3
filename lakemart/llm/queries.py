"""Reports that run the text operators on a directory of tables. Each takes `(spark, data_dir)`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import sentence_pieces
from lakemart.llm.archive import Archive
from lakemart.llm.decontamination import find_contamination
from lakemart.llm.jaccard_join import jaccard_join
from lakemart.llm.line_dedup import dedup_lines
from lakemart.llm.pii import BASE_PATTERNS, find_pii, fit_pii
from lakemart.llm.pii_examples import generate_synthetic_examples
from lakemart.llm.top_k import top_k
from lakemart.llm.toxicity import THRESHOLD, fit_from_labels, score_toxicity
from lakemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from lakemart.llm.warc import index_records, extract_page_id, build_page_records
from lakemart.runtime import new_scratch_path, create_small_df, repartition_if_small
from lakemart.sources.raw import RawTables

PIECE_MODEL = "piece_bpe_32k.model"
CAPTURED_AT = datetime(2025, 1, 1)

# Manually curated (host, path, verdict) rules. They take precedence over the patterns.
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Gambling, adult, drug, spam and advertising sites, and pages with no prose content.
BLOCKED_PATTERNS = (
    "^casino^",
    "^bets^",
    "^betting^",
    "||adult^",
    "^porn^",
    "^xxx^",
    "^cheap^*pills^",
    "||spam^",
    "||ads^",
    "/ads/",
    "/banner/*/click^",
    "/wp-login.php^",
    ".exe|",
)
_SITE_PRIORITY = 1


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and link count."""
    return jaccard_join(RawTables(spark, data_dir)["documents"]).drop("n_rows")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantised inner product."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * 256))

    embeddings = RawTables(spark, data_dir)["embeddings"]
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    tables = RawTables(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    deduplicated = dedup_lines(RawTables(spark, data_dir)["documents"])
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page URL's allow/block verdict and the site `rule` or `pattern` that decided it."""
    sites = create_small_df(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    pattern_rows = [(pattern, BLOCK) for pattern in BLOCKED_PATTERNS]
    patterns = create_small_df(spark, pattern_rows, "pattern string, verdict string")
    rules = build_site_rules(sites, _SITE_PRIORITY).union(build_pattern_rules(patterns))
    is_site_rule = F.col("priority") == _SITE_PRIORITY
    return classify_urls(RawTables(spark, data_dir)["pages"], rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one WARC record per page, then read the records back and return their metadata."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.add(build_page_records(RawTables(spark, data_dir)["pages"], CAPTURED_AT))
    return index_records(archive.records()).select(
        extract_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(F.col("refers_to")).alias("refers_to"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = RawTables(spark, data_dir)["documents"]
    model = sentence_pieces.read_model(PIECE_MODEL)
    return sentence_pieces.encode(docs, model, packed=True, with_decoded=True).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts by type, a base span digest and all spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(entity_type: str) -> Column:
        return F.size(
            F.filter(base_spans, lambda span: span["kind"] == entity_type)
        ).cast("long")

    base_spans = F.filter("pii", lambda span: span["base"])
    docs = repartition_if_small(
        RawTables(spark, data_dir)["documents"].select("doc_id", "text")
    )
    return find_pii(docs, fit_pii(generate_synthetic_examples(spark))).select(
        "doc_id",
        *(
            count_base_spans(entity_type).alias(f"n_{entity_type}")
            for entity_type in BASE_PATTERNS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding a 20% holdout's text and labels from training."""
    tables = RawTables(spark, data_dir)
    docs = tables["documents"].select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_from_labels(
        docs.where(~is_held_out), tables["labels"].where(~is_held_out)
    )
    return score_toxicity(repartition_if_small(docs), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
