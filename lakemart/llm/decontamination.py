"""Benchmark contamination detection by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and selects the minimum
hash in each sliding window. The selection depends only on the words in the window, so a
window-length passage has the same fingerprint, at the same offset, wherever it occurs. Only about
two in seven positions are joined with the benchmark. Each hit is then extended to the full window
and verified word for word, so there are no false negatives and hash collisions are harmless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.execution import (
    Materializer,
    broadcast_if_small,
    document_key,
    intermediate_tables,
    unused_column_name,
)
from lakemart.llm.expressions import ascii_lower, indices, let, or_empty
from lakemart.runtime import checkpoint, repartition_if_small

# A word is a run of digits, lower-case letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
_POSITION_MASK = (1 << 31) - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report the word spans in each document that match a window of a benchmark item.

    `benchmark` has `item_id` and `text` columns. A window is `window_size` consecutive words of an
    item, or the whole item if it is shorter. Returns the id, `n_words`, `n_hit`, the sorted
    matching `item_ids` and `spans`, the maximal runs of matched words as zero-based `(start, end)`
    ranges with `end` exclusive.

    Null or empty texts have no words and never match. There is one row per distinct id and text,
    including null ids. Duplicate item ids are listed once, and items with a null id are matched
    but not listed. Other columns are ignored, and texts are never truncated.
    """
    with intermediate_tables(docs.sparkSession, "contamination") as materialize:
        word_counts, hits = _find_matches(
            materialize, docs, benchmark, window_size, id_column, text_column
        )
        report = word_counts.join(hits, "document", "left").select(
            F.col("document.id").alias(id_column),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
        return checkpoint(report)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` matches, leaving the rest unchanged."""
    key_column = unused_column_name(docs)
    with intermediate_tables(docs.sparkSession, "contamination") as materialize:
        _, hits = _find_matches(
            materialize, docs, benchmark, window_size, id_column, text_column
        )
        contaminated_keys = checkpoint(hits.select(F.col("document").alias(key_column)))
    join_condition = document_key(id_column, text_column) == F.col(key_column)
    return docs.join(broadcast_if_small(contaminated_keys), join_condition, "left_anti")


def winnow(words: Column, window_size: int) -> Column:
    """Select `(position, fingerprint)` pairs, at least one in every run of `window_size` words."""
    gram_size = (window_size + 1) // 2
    grams_per_window = window_size - gram_size + 1

    def select_fingerprints(words: Column) -> Column:
        def hash_gram(start: Column) -> Column:
            return F.xxhash64(*(words[start + offset] for offset in range(gram_size)))

        def pack_hash_and_position(start: Column) -> Column:
            # Pack the position into the low bits so that hash ties resolve to the leftmost k-gram.
            return hash_gram(start).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

        def find_window_minima(packed: Column) -> Column:
            if grams_per_window == 1:
                return packed
            return F.transform(
                indices(F.size(words) - window_size + 1),
                lambda start: F.least(
                    *(packed[start + offset] for offset in range(grams_per_window))
                ),
            )

        def build_fingerprint(minimum: Column) -> Column:
            position = minimum.bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(
                position.alias("position"), hash_gram(position).alias("fingerprint")
            )

        packed = F.transform(
            indices(F.size(words) - gram_size + 1), pack_hash_and_position
        )
        return F.transform(
            F.array_distinct(let(packed, find_window_minima)), build_fingerprint
        )

    return let(words, select_fingerprints)


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(or_empty(text_column)), F.lit(WORD_PATTERN), 0
    )


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    """Return `words[start:end]` at a cost independent of the text length."""
    return F.transform(F.sequence(start, end - 1), lambda position: words[position])


def _find_matches(
    materialize: Materializer,
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents and merged matches for the contaminated ones."""
    if window_size < 1:
        raise ValueError("A window must hold at least one word")
    texts = repartition_if_small(docs.select(id_column, text_column)).select(
        document_key(id_column, text_column).alias("document"),
        F.col(text_column).alias("text"),
    )
    windows = materialize(_build_benchmark_windows(benchmark, window_size))
    min_window_size = windows.agg(F.min(F.size("passage"))).first()[0] or window_size
    index = broadcast_if_small(
        materialize(_build_fingerprint_index(windows, window_size, min_window_size)),
        F.size("reaches") * 32,
    )
    scanned = materialize(
        _find_candidate_ranges(texts, index, sorted({window_size, min_window_size}))
    )

    candidates = scanned.where(F.size("candidates") > 0).select(
        "document", "candidates"
    )
    passages = _extract_candidate_passages(
        texts, broadcast_if_small(candidates, F.size("candidates") * 32)
    )
    passage_bytes = F.octet_length(F.array_join("passage", "")) + F.size("passage") * 16
    matches = passages.join(broadcast_if_small(windows, passage_bytes), "passage")
    return scanned.select("document", "n_words"), _merge_spans(matches)


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def extract_passages(words: Column) -> Column:
        length = F.greatest(F.least(F.size(words), F.lit(window_size)), F.lit(1))
        starts = indices(F.size(words) - length + 1)
        return F.transform(
            starts, lambda start: _slice_words(words, start, start + length)
        )

    passage = F.explode(let(_tokenize("text"), extract_passages))
    return benchmark.select("item_id", passage.alias("passage")).distinct()


def _build_fingerprint_index(
    windows: DataFrame, window_size: int, min_window_size: int
) -> DataFrame:
    """Map each benchmark fingerprint to its offsets within windows and those windows' lengths."""
    passage = F.col("passage")
    is_full_window = F.size(passage) == window_size
    anchor = F.when(is_full_window, winnow(passage, window_size)).otherwise(
        winnow(passage, min_window_size)
    )[0]
    extent = F.struct(
        F.col("anchor.position").alias("before"), F.size(passage).alias("length")
    )
    anchored = windows.select(passage, anchor.alias("anchor"))
    return anchored.groupBy("anchor.fingerprint").agg(
        F.collect_set(extent).alias("reaches")
    )


def _find_candidate_ranges(
    texts: DataFrame, index: DataFrame, window_sizes: list[int]
) -> DataFrame:
    """Return each document's `n_words` and the word ranges around fingerprints found in `index`."""
    words = F.col("words")
    winnowed = F.concat(*(winnow(words, window_size) for window_size in window_sizes))
    fingerprints = texts.select("document", _tokenize("text").alias("words")).select(
        "document",
        F.size(words).cast("long").alias("n_words"),
        F.posexplode_outer(winnowed).alias("number", "pick"),
    )
    joined = fingerprints.join(
        index, F.col("pick.fingerprint") == F.col("fingerprint"), "left"
    )
    # Keep each document's first row even if unmatched, to preserve its word count.
    filtered = joined.where(
        F.col("reaches").isNotNull() | (F.coalesce("number", F.lit(0)) == 0)
    )
    seeds = filtered.select(
        "document",
        "n_words",
        "pick.position",
        F.explode_outer("reaches").alias("reach"),
    )
    start = F.col("position") - F.col("reach.before")
    end = start + F.col("reach.length")
    in_bounds = (start >= 0) & (end <= F.col("n_words"))
    candidate = F.when(in_bounds, F.struct(start.alias("start"), end.alias("end")))
    return seeds.groupBy("document", "n_words").agg(
        F.collect_set(candidate).alias("candidates")
    )


def _extract_candidate_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate range, with the document's words in that range."""

    def extract_passages(words: Column) -> Column:
        return F.transform(
            "candidates",
            lambda span: span.withField(
                "passage", _slice_words(words, span["start"], span["end"])
            ),
        )

    return texts.join(candidates, "document").select(
        "document", F.inline(let(_tokenize("text"), extract_passages))
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans within each document."""
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reached")
    doc_window = Window.partitionBy("document").orderBy(start, end)
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_span = prev_max_end.isNull() | (start > prev_max_end)
    starts = F.sort_array(F.collect_list(F.when(is_new_span, start)))
    ends = F.array_append(
        F.sort_array(F.collect_list(F.when(is_new_span, prev_max_end))), F.max(end)
    )
    with_prev_end = matches.withColumn("reached", F.max(end).over(preceding_rows))
    return with_prev_end.groupBy("document").agg(
        F.sum(F.greatest(end - F.greatest(start, prev_max_end), F.lit(0))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
    )
