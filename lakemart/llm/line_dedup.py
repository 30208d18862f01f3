"""Line-level fuzzy deduplication by edit distance, using only built-in Spark functions.

Two strings within edit distance d become equal after deleting at most d characters from each
(Bocek, Hunt and Stiller, 2007). Candidate pairs are therefore generated by joining on hashed
deletion variants, then verified by edit distance.

Generating a variant per character would produce far more data than the corpus itself. However, if a
line is split into d + 1 segments, any line within d edits contains one of them unchanged at nearly
the same position, and the two lines are still within d edits once it is removed. Repeatedly
removing shared segments leaves a short remainder (`rest`), keyed by a hash of the removed segments
(`context`). Contexts unique to one line are pruned, and variants are generated only for the
surviving remainders. This introduces no false negatives, regardless of line length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.execution import (
    Materializer,
    broadcast_if_small,
    document_key,
    intermediate_tables,
    unused_column_name,
)
from lakemart.llm.expressions import indices, let
from lakemart.operators.joins import lookup_join
from lakemart.runtime import checkpoint, repartition_if_small

_TRIM_CHARS = " \t\r"
_SHORT_REMAINDER_LENGTH = 16
_SPLITS_PER_PASS = 3
# Force a sort-merge join: Spark's size estimates ignore exploded rows, so it would broadcast them.
_SHUFFLE_JOIN_HINT = "merge"


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed_lines",
) -> DataFrame:
    """Remove every line within `max_edits` character edits of any earlier line in the corpus.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Lines are ordered by document id (nulls first), then by line number; texts that share
    an id are ordered by their hash. Blank lines are always kept.

    Returns all rows and columns, with the text rewritten and the zero-based numbers of the removed
    lines in `removed_column`, which overwrites any existing column of that name. Null text stays
    null, and text with every line removed becomes empty. Rows with the same id and text count as
    one document and get the same result. The cost of a line with near duplicates grows as its
    length to the power of `max_edits`. With `max_edits=0`, only exact duplicates are removed.
    """
    if max_edits < 0:
        raise ValueError("The edit bound can't be negative")
    doc_key = document_key(id_column, text_column)
    texts = repartition_if_small(docs.select(id_column, text_column)).select(
        doc_key.alias("document"), F.col(text_column).alias("text")
    )
    with intermediate_tables(docs.sparkSession, "line-dedup") as materialize:
        by_document = _find_duplicate_lines(materialize, texts, max_edits).groupBy(
            "place.document"
        )
        line_numbers = F.sort_array(F.collect_set("place.number"))
        removals = checkpoint(by_document.agg(line_numbers.alias("numbers")))

    temp_column = unused_column_name(docs, removed_column)
    removal = F.col(temp_column)
    text = F.col(text_column)
    removals = broadcast_if_small(removals, F.size("numbers") * 4)
    removals = removals.select(F.struct("document", "numbers").alias(temp_column))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(indices(F.size(lines)), removal["numbers"])
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    output_columns = {
        text_column: F.when(removal.isNull(), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        removed_column: F.coalesce(removal["numbers"], F.array()),
    }
    return (
        docs.join(removals, doc_key == removal["document"], "left")
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _find_duplicate_lines(
    materialize: Materializer, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the position (`place`) of every line within `max_edits` edits of an earlier line."""
    line = F.col("line")
    digest_columns = ["digest_high", "digest_low"]
    occurrences = materialize(
        _explode_lines(texts).select(
            "place",
            F.xxhash64(line).alias("digest_high"),
            F.xxhash64(F.lit(1), line).alias("digest_low"),
            F.array(
                *(split["context"] for split in _generate_initial_splits(max_edits))
            ).alias("contexts"),
        )
    )
    distinct_lines = materialize(
        occurrences.groupBy(*digest_columns).agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("contexts").alias("contexts"),
        )
    )
    repeated_lines = distinct_lines.where("copies > 1").select(
        *digest_columns, F.col("place").alias("earliest")
    )
    exact_duplicates = occurrences.join(
        broadcast_if_small(repeated_lines, 64), digest_columns
    ).where("place != earliest")
    if max_edits == 0:
        return exact_duplicates.select("place")
    candidates = materialize(_find_candidate_lines(materialize, texts, distinct_lines))
    pairs = _join_deletion_variants(
        _reduce_to_short_remainders(materialize, candidates, max_edits), max_edits
    )
    return exact_duplicates.select("place").union(
        _verify_pairs(pairs, candidates, max_edits)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with columns `place`, `line` and `length`."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "padded")
    )
    non_blank_lines = lines.where(F.col("padded").rlike(f"[^{_TRIM_CHARS}]"))
    return _trim_lines(non_blank_lines)


def _trim_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    position = F.struct("document", "number")
    line = F.btrim("padded", F.lit(_TRIM_CHARS))
    trimmed = lines.select(position.alias("place"), line.alias("line"), *extra_columns)
    return trimmed.withColumn("length", F.length("line"))


def _generate_splits(
    context: Column,
    remainder: Column,
    base_length: Column,
    length_diff: int,
    max_edits: int,
) -> list[Column]:
    """Return a split for each segment `remainder` could share with a string of `base_length`.

    Each split removes that segment. `remainder` is `length_diff` characters longer than the other
    string. Some unchanged segment i has at most i edits before it and `max_edits` - i after it,
    which bounds how far it can shift.
    """
    splits = []
    for segment in range(max_edits + 1):
        start, end = (
            (base_length * (segment + step) / (max_edits + 1)).cast("int")
            for step in (0, 1)
        )
        edits_after = max_edits - segment
        for shift in range(
            max(-segment, length_diff - edits_after),
            min(segment, length_diff + edits_after) + 1,
        ):
            position, length = start + shift + 1, end - start
            segment_text = F.substring(remainder, position, length)
            splits.append(
                F.struct(
                    F.xxhash64(context, F.lit(segment), segment_text).alias("context"),
                    F.overlay(remainder, F.lit(""), position, length).alias("rest"),
                    (base_length - length).alias("base"),
                )
            )
    return splits


def _generate_initial_splits(max_edits: int) -> list[Column]:
    """Return the splits of a full line for each possible length of the shorter line in a pair."""
    base_lengths = [
        F.greatest(F.col("length") - length_diff, F.lit(0))
        for length_diff in range(max_edits + 1)
    ]
    return [
        split
        for length_diff, base_length in enumerate(base_lengths)
        for split in _generate_splits(
            base_length, F.col("line"), base_length, length_diff, max_edits
        )
    ]


def _find_shared_contexts(df: DataFrame) -> DataFrame:
    return df.groupBy("context").count().where("count > 1").select("context")


def _find_candidate_lines(
    materialize: Materializer, texts: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return distinct lines that share an initial context, with their text and shared contexts."""
    line_contexts = distinct_lines.select(
        "place", F.explode(F.array_distinct("contexts")).alias("context")
    )
    shared_contexts = line_contexts.join(
        broadcast_if_small(materialize(_find_shared_contexts(line_contexts))),
        "context",
        "left_semi",
    )
    by_line = shared_contexts.groupBy("place").agg(
        F.collect_list("context").alias("contexts")
    )
    line_refs = F.collect_list(F.struct("place.number", "contexts"))
    refs_by_document = materialize(
        by_line.groupBy("place.document").agg(line_refs.alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("padded", lines[ref["number"]])
        )

    candidate_docs = texts.join(
        broadcast_if_small(refs_by_document, F.size("wanted") * 64), "document"
    )
    lines = candidate_docs.select(
        "document", F.inline(let(F.split("text", "\n"), attach_line_text))
    )
    return _trim_lines(lines, "contexts").dropDuplicates(["place"])


def _reduce_to_short_remainders(
    materialize: Materializer, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Split candidates until their remainders are short, pruning contexts that occur only once."""
    context = F.col("context")
    remainder = F.col("rest")
    base_length = F.col("base")
    next_splits = F.when(
        base_length <= max(_SHORT_REMAINDER_LENGTH, max_edits),
        F.array(F.struct(context, remainder, base_length)),
    )
    for length_diff in range(max_edits + 1):
        splits = F.array(
            *_generate_splits(context, remainder, base_length, length_diff, max_edits)
        )
        next_splits = next_splits.when(
            F.length(remainder) - base_length == length_diff, splits
        )

    remainders = candidates.select(
        "place", "contexts", F.inline(F.array(*_generate_initial_splits(max_edits)))
    )
    remainders = remainders.where(F.array_contains("contexts", context))
    while True:
        for _ in range(_SPLITS_PER_PASS):
            remainders = remainders.select("place", F.inline(next_splits))
        remainders = materialize(
            lookup_join(
                remainders,
                _find_shared_contexts(remainders).hint(_SHUFFLE_JOIN_HINT),
                ["context"],
                "semi",
            )
        )
        if remainders.where(
            base_length > max(_SHORT_REMAINDER_LENGTH, max_edits)
        ).isEmpty():
            return remainders


def _join_deletion_variants(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Self-join on deletion variants to produce candidate (`place`, `earlier`) pairs.

    Lines that produce a variant by deleting the same positions align identically with any other
    line. The earliest therefore represents the group, which avoids generating all pairs for a hot
    join key.
    """
    position, remainder = F.col("at"), F.col("rest")
    variants = remainders.withColumns({"limit": F.length(remainder), "gaps": F.lit(0)})
    for _ in range(max_edits):
        # Delete right to left so each set of positions is generated once. Position 0 is a no-op.
        variants = variants.withColumn(
            "at", F.explode(F.sequence(F.lit(0), "limit"))
        ).withColumns(
            {
                "rest": F.when(position == 0, remainder).otherwise(
                    F.overlay(remainder, F.lit(""), position, 1)
                ),
                "limit": F.greatest(position - 1, F.lit(0)),
                "gaps": F.xxhash64("gaps", position),
            }
        )
    hashed_variants = variants.select(
        "place", "gaps", F.xxhash64("context", remainder).alias("variant")
    )
    earliest = hashed_variants.groupBy("variant", "gaps").agg(
        F.min("place").alias("earlier")
    )
    pairs = lookup_join(
        hashed_variants, earliest.drop("gaps").hint(_SHUFFLE_JOIN_HINT), ["variant"]
    )
    return (
        pairs.where("earlier < place")
        .select("place", "earlier")
        .distinct()
        .hint(_SHUFFLE_JOIN_HINT)
    )


def _verify_pairs(pairs: DataFrame, candidates: DataFrame, max_edits: int) -> DataFrame:
    earlier_lines = candidates.select(
        F.col("place").alias("earlier"), F.col("line").alias("original")
    )
    line_pairs = pairs.join(candidates.select("place", "line"), "place").join(
        earlier_lines, "earlier"
    )
    # Common affixes don't affect the distance, and Spark's levenshtein is quadratic even if bounded.
    stripped_pair = _strip_common_prefix_and_reverse(
        _strip_common_prefix_and_reverse(F.array("line", "original"))
    )
    distance = let(
        stripped_pair, lambda pair: F.levenshtein(pair[0], pair[1], max_edits)
    )
    return line_pairs.where(distance >= 0).select("place")


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix of two strings, found by binary search, then reverse each string."""
    steps = F.lit([1 << bit for bit in reversed(range(30))])

    def process_pair(pair: Column) -> Column:
        def extend_prefix(prefix_length: Column, step: Column) -> Column:
            next_length = prefix_length + step
            in_bounds = next_length <= F.octet_length(pair[0])
            prefixes_match = F.left(pair[0], next_length) == F.left(
                pair[1], next_length
            )
            return F.when(in_bounds & prefixes_match, next_length).otherwise(
                prefix_length
            )

        def reverse_suffixes(prefix_length: Column) -> Column:
            return F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
            )

        return F.aggregate(steps, F.lit(0), extend_prefix, reverse_suffixes)

    return let(pair, process_pair)
