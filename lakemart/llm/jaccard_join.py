"""An exact Jaccard self-join on word shingles, using T-occurrence search.

A set of n shingles can only reach similarity t with a set that shares at least T = ceil(t n) of them.

1. Prune documents with fewer than T shingles that occur elsewhere. This eliminates most documents.
2. Deduplicate the remaining sets, sort them by their smallest hashes to colocate near duplicates,
   and partition them into segments that each fit into a task.
3. Route each set as a probe only to other segments with which it shares a rare shingle; see `routing`.
4. Build an inverted index per segment and query it with local sets and probes using DivideSkip.
   Each segment emits a count and one spanning edge per set, never the full list of pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lakemart.llm.batches import ROW_OVERHEAD, flatten_list_array, lengths_to_offsets
from lakemart.llm.divide_skip import InvertedIndex
from lakemart.llm.execution import (
    Materializer,
    broadcast_if_small,
    intermediate_tables,
    unused_column_name,
)
from lakemart.llm.routing import Routes, min_required_overlap, find_shared_prefixes
from lakemart.llm.shingles import count_shared_shingles, build_shingle_sets
from lakemart.operators.components import with_connected_components
from lakemart.operators.joins import lookup_join
from lakemart.operators.ordered import Ordered, sum_before
from lakemart.runtime import checkpoint, repartition_if_small

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
SEGMENT_SHINGLES = 250_000
# Above this many probes per set, it is cheaper to find large near-duplicate components first.
_HOT_SEGMENT_FACTOR = 4
_LARGE_COMPONENT_SETS = 16


def jaccard_join(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_shingles: int = SEGMENT_SHINGLES,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `min_similarity`.

    Returns one row per integer id with `n_shingles`, `component_id` (the minimum id in its connected
    component), `n_links` (the number of other documents it matches) and `n_rows`. Shingles are
    compared by 64-bit hashes. `segment_shingles` controls task size and does not affect the result.

    The threshold is inclusive. A null or blank text has no shingles and no links. Rows with a null
    id are excluded. Rows that share an id are treated as one document, represented by their largest
    shingle set. Other columns are ignored, and texts are never truncated.
    """
    texts = _prepare_texts(docs, id_column, text_column)
    linked = _link_similar_documents(
        texts, min_similarity, width, segment_shingles, every_link=True
    )
    return linked.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_shingles: int = SEGMENT_SHINGLES,
) -> DataFrame:
    """Return the document with the minimum id in each `jaccard_join` component, unchanged.

    Documents with no words or a null id are all retained. Rows that share an id are deduplicated to
    the one with the longest text. Links are not counted, so documents already known to be connected
    are not compared, which avoids quadratic work on large clusters of near duplicates.
    """
    texts = _prepare_texts(docs, id_column, text_column)
    components = _link_similar_documents(
        texts, min_similarity, width, segment_shingles, every_link=False
    )
    temp_column = unused_column_name(docs)
    doc_id = F.col(id_column)
    text = F.col(text_column)
    is_canonical = F.col("id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1

    def filter_docs(selected: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(selected.select(F.col("id").alias(temp_column)))
        return docs.join(ids, doc_id == F.col(temp_column), how)

    unique_docs = filter_docs(
        components.where(~is_canonical | has_duplicate_id), "left_anti"
    )
    longest = F.max_by(F.struct("*"), F.struct(F.length(text), text)).alias(temp_column)
    deduped = (
        filter_docs(components.where(is_canonical & has_duplicate_id), "left_semi")
        .groupBy(doc_id)
        .agg(longest)
    )
    return unique_docs.union(deduped.select(f"{temp_column}.*"))


def _prepare_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    return repartition_if_small(texts.dropna(subset="id"))


def _link_similar_documents(
    texts: DataFrame, min_similarity: float, width: int, capacity: int, every_link: bool
) -> DataFrame:
    """Compute the `jaccard_join` result. If `every_link` is false, `n_links` is only a lower bound."""
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError(
            "The similarity must lie in (0, 1] and a shingle needs at least one word"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)

    with intermediate_tables(texts.sparkSession, "jaccard-join") as materialize:
        counts = materialize(count_shared_shingles(texts, width))
        size, shared = F.col("size"), F.col("shared")
        is_candidate = (size > 0) & (
            shared * threshold.denominator >= size * threshold.numerator
        )
        candidate_ids = broadcast_if_small(counts.where(is_candidate).select("id"))
        sets = materialize(
            build_shingle_sets(texts.join(candidate_ids, "id", "left_semi"), width)
        )
        members = materialize(_members(sets))
        segments = materialize(_assign_segments(materialize, sets, members, capacity))
        prefixes = materialize(find_shared_prefixes(segments, threshold))

        def search(probe_routes: DataFrame, at_home: bool) -> DataFrame:
            return materialize(
                _search_segments(
                    segments, materialize(probe_routes), threshold, capacity, at_home
                )
            )

        routes = Routes(materialize, prefixes.withColumn("rank", F.col("segment")))
        if every_link or routes.most_visits() <= _HOT_SEGMENT_FACTOR * segments.count():
            matches = search(routes.visits(), at_home=True)
        else:
            matches = search(routes.first_visits(), at_home=True)
            remaining = Routes(
                materialize, _rank_large_components_first(prefixes, matches)
            )
            matches = matches.union(search(remaining.visits(), at_home=False))
        return checkpoint(_build_report(counts, members, matches))


def _rank_large_components_first(prefixes: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each large component one `rank` that sorts before smaller components and all other sets."""
    large_components = _find_components(matches).where(
        F.col("group_size") >= _LARGE_COMPONENT_SETS
    )
    rank = F.struct(
        F.coalesce(-F.col("group_size"), F.lit(0)).alias("order"),
        F.coalesce("group_id", "segment").alias("name"),
    )
    ranked = prefixes.join(large_components, F.col("id") == F.col("set_id"), "left")
    return ranked.select(*prefixes.columns, rank.alias("rank"))


def _members(sets: DataFrame) -> DataFrame:
    """Map each document to its `set_id` (the minimum id with an identical set) and `copies` count."""
    largest = F.max(
        F.struct("size", "digest", F.slice("shingles", 1, 3).alias("least"))
    )
    doc_sets = sets.groupBy("id").agg(largest.alias("set")).select("id", "set.*")
    distinct_sets = doc_sets.groupBy("digest").agg(
        F.min("id").alias("set_id"), F.count("*").alias("copies")
    )
    return lookup_join(doc_sets, distinct_sets, ["digest"])


def _assign_segments(
    materialize: Materializer, sets: DataFrame, members: DataFrame, capacity: int
) -> DataFrame:
    """Return one row per distinct set, with its `copies` count and `segment` number."""
    ordered = Ordered.split(members.where("id = set_id"), [], ["least", "id"])
    assignments = ordered.scan(before=sum_before(F.col("size") + ROW_OVERHEAD)).rows
    segment = F.floor(F.col("before") / capacity).alias("segment")
    assignments = broadcast_if_small(
        materialize(assignments.select("id", "digest", "copies", segment))
    )
    segmented = sets.join(assignments, ["id", "digest"]).select(
        "segment", "id", "copies", "shingles"
    )
    return segmented.repartition("segment").dropDuplicates(["segment", "id"])


def _search_segments(
    segments: DataFrame,
    probe_routes: DataFrame,
    threshold: Fraction,
    capacity: int,
    at_home: bool,
) -> DataFrame:
    """Query each segment with its probes and, if `at_home` is true, with its own local sets.

    A segment with many probes is salted to spread the search across several tasks.
    """
    probes = segments.drop("segment").join(broadcast_if_small(probe_routes), "id")
    num_salts = F.ceil(F.sum(F.size("shingles")) / capacity)
    salt_counts = checkpoint(probes.groupBy("segment").agg(num_salts.alias("shifts")))
    salt_counts = broadcast_if_small(salt_counts)

    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("shifts", F.lit(1)) - 1))
    local_sets = segments.join(salt_counts, "segment", "left" if at_home else "inner")
    local_sets = local_sets.withColumn("shift", all_salts)
    probe_salt = F.pmod(F.xxhash64("id"), F.col("shifts"))
    probes = probes.join(salt_counts, "segment").withColumn("shift", probe_salt)

    def group_by_salted_segment(sets: DataFrame) -> GroupedData:
        columns = ("segment", "shift", "id", "copies", "shingles")
        return sets.select(*(F.col(name).alias(name) for name in columns)).groupBy(
            "segment", "shift"
        )

    def search(key: tuple, local_sets: pa.Table, probes: pa.Table) -> pa.Table:
        return _search_segment(
            local_sets, probes, threshold, at_home and key[1].as_py() == 0
        )

    grouped = group_by_salted_segment(local_sets).cogroup(
        group_by_salted_segment(probes)
    )
    return grouped.applyInArrow(search, "id long, root long, links long")


def _search_segment(
    local_sets: pa.Table, probes: pa.Table, threshold: Fraction, query_local_sets: bool
) -> pa.Table:
    """Return each matched set's count of matching documents and its component `root` in this segment."""
    local_sets = local_sets.take(
        pc.sort_indices(pc.list_element(local_sets["shingles"], 0))
    )
    all_sets = pa.concat_tables([local_sets, probes.cast(local_sets.schema)])
    ids = np.asarray(all_sets["id"])
    copies = np.asarray(all_sets["copies"])
    shingles, sizes = flatten_list_array(all_sets["shingles"])
    offsets = lengths_to_offsets(sizes)
    num_local = len(local_sets)
    index = InvertedIndex(shingles[: offsets[num_local]], sizes[:num_local])

    links = np.zeros(len(ids), np.int64)
    roots = ids[:num_local].copy()
    first_match = np.arange(len(ids))
    for query in range(0 if query_local_sets else num_local, len(ids)):
        hashes = shingles[offsets[query] : offsets[query + 1]]
        matches, overlaps = index.search(
            hashes, min_required_overlap(len(hashes), threshold), min(query, num_local)
        )
        union_sizes = sizes[matches] + len(hashes) - overlaps
        matches = matches[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]
        if len(matches):
            links[query] += copies[matches].sum()
            links[matches] += copies[query]
            first_match[query] = matches[0]
            roots_to_merge = np.unique(
                roots[np.append(matches, query) if query < num_local else matches]
            )
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    has_links = links > 0
    return pa.table(
        {
            "id": ids[has_links],
            "root": roots[first_match[has_links]],
            "links": links[has_links],
        }
    )


def _find_components(matches: DataFrame) -> DataFrame:
    """Return each linked `set_id` with its total `links`, `group_id` and `group_size`."""
    totals = matches.groupBy(F.col("id").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    return with_connected_components(totals, "set_id", matches.select("id", "root"))


def _build_report(
    counts: DataFrame, members: DataFrame, matches: DataFrame
) -> DataFrame:
    doc_components = lookup_join(
        members.drop("size"), _find_components(matches), ["set_id"], "left"
    )
    return counts.join(doc_components, "id", "left").select(
        "id",
        F.col("size").alias("n_shingles"),
        F.coalesce("group_id", "set_id", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        F.col("rows").alias("n_rows"),
    )
