"""Entity resolution for customer IDs that refer to the same customer under different spellings.

Candidate pairs are generated by blocking on similar names. An unsupervised Fellegi-Sunter model
then separates true matches from distinct customers who share a name, weighting each attribute by
how much more often it agrees between similarly named customers than between unrelated ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakemart.functions.text import normalize_alphanumeric, normalize_text
from lakemart.operators.components import with_connected_components
from lakemart.operators.joins import lookup_join
from lakemart.runtime import checkpoint, run_concurrently, create_small_df
from lakemart.sources.tables import Table

COMPARISON_COLUMNS = ("same_country", "same_salesperson", "same_product")
# Ordered from strongest to weakest. The model learns a match prior for each level.
NAME_AGREEMENT_LEVELS = ("same", "close", "same_short", "close_short")
_SHORT_NAME_LENGTH = 6
_EM_ITERATIONS = 200
_MODEL_SCHEMA = ", ".join(
    [
        "names string",
        *(f"{name} boolean" for name in COMPARISON_COLUMNS),
        "match_probability double",
    ]
)


def match_customers(
    customers: DataFrame,
    change_feed: DataFrame,
    sales: DataFrame,
    model_table: Table,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per customer ID with its cluster and a `canonical_name` for marts to group by.

    `match_probability` is the score of the ID's best match, or null if it is unmatched. Pairs known
    never to have shared a country are not linked, since one false positive merges two entire
    clusters. If they are otherwise likely matches, `possible_match_id` flags them for review.
    The match probability for each comparison pattern is saved to `model_table`.
    """
    columns = ["customer_id", "customer_name", "country", "_synced_at"]
    records = customers.select(columns).union(
        change_feed.where(~F.col("_deleted")).select(columns)
    )
    records = records.dropna(subset="customer_id")
    profiles, variants = run_concurrently(
        model_table.spark,
        [
            lambda: checkpoint(_build_profiles(records, sales)),
            lambda: _find_shared_variants(records),
        ],
    )
    pairs = checkpoint(
        _compare_pairs(_generate_candidate_pairs(variants, profiles), profiles)
    )

    patterns = (
        pairs.groupBy("names", "by_name_alone", *COMPARISON_COLUMNS).count().collect()
    )
    model_rows = _fit_em(patterns, _estimate_chance_agreement(profiles))
    probabilities = model_table.replace(
        create_small_df(model_table.spark, model_rows, _MODEL_SCHEMA)
    )
    scored_pairs = lookup_join(
        pairs, probabilities, ["names", *COMPARISON_COLUMNS], nulls_match=True
    )
    likely_matches = scored_pairs.where(F.col("match_probability") > threshold)
    return _cluster_matches(
        profiles.select("customer_id", "customer_name"), likely_matches
    )


def _cluster_matches(customers: DataFrame, likely_matches: DataFrame) -> DataFrame:
    country_conflict = F.col("same_country").eqNullSafe(False)
    edges = likely_matches.where(~country_conflict).select("id_a", "id_b")
    members = checkpoint(with_connected_components(customers, "customer_id", edges))
    clusters = members.dropna(subset="customer_name").groupBy("group_id")
    canonical_names = clusters.agg(
        F.trim(F.min_by("customer_name", "customer_id")).alias("canonical_name")
    )
    reversed_matches = likely_matches.withColumns(
        {"id_a": F.col("id_b"), "id_b": F.col("id_a")}
    )
    matches_by_id = likely_matches.unionByName(reversed_matches).groupBy(
        F.col("id_a").alias("customer_id")
    )
    match_summary = matches_by_id.agg(
        F.max(F.when(~country_conflict, F.col("match_probability"))).alias(
            "match_probability"
        ),
        F.min(F.when(country_conflict, F.col("id_b"))).alias("possible_match_id"),
    )
    return lookup_join(members, canonical_names, ["group_id"], "left").join(
        match_summary, "customer_id", "left"
    )


def _build_profiles(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each ID's latest name, countries, and most frequent salesperson and product."""
    name = F.col("customer_name")
    latest_record = F.max(F.when(F.trim(name) != "", F.struct("_synced_at", name)))
    profiles = records.groupBy("customer_id").agg(
        latest_record["customer_name"].alias("customer_name"),
        F.collect_set(normalize_text("country")).alias("countries"),
    )
    for key in ("salesperson_id", "product_id"):
        counts = sales.groupBy("customer_id", key).count().dropna()
        most_frequent = counts.groupBy("customer_id").agg(
            F.max_by(key, F.struct("count", key)).alias(key)
        )
        profiles = profiles.join(most_frequent, "customer_id", "left")
    return profiles


def _find_shared_variants(records: DataFrame) -> DataFrame:
    """Return each ID's name variants (at most one character deleted) that another ID shares."""
    name = F.col("name")
    normalized_records = records.select(
        "customer_id",
        normalize_alphanumeric(F.col("customer_name")).alias("name"),
        normalize_text("country").alias("country"),
    )
    is_short = F.length(name) < _SHORT_NAME_LENGTH
    # Deleting at position length + 1 yields the unchanged name.
    positions = F.sequence(F.lit(1), F.length(name) + 1)
    variants = (
        normalized_records.where(name != "")
        .distinct()
        .withColumn("position", F.explode(positions))
        .select(
            "customer_id",
            "country",
            is_short.alias("is_short"),
            F.xxhash64(name).alias("spelling"),
            F.xxhash64(F.overlay(name, F.lit(""), "position", 1)).alias("variant"),
        )
    )
    # Most variants belong to a single ID and can't produce a candidate pair.
    is_shared = (F.min("customer_id") < F.max("customer_id")).alias("is_shared")
    shared_variants = variants.groupBy("variant").agg(is_shared).where("is_shared")
    return checkpoint(
        lookup_join(variants, shared_variants.hint("merge"), ["variant"], "semi")
    )


def _generate_candidate_pairs(variants: DataFrame, profiles: DataFrame) -> DataFrame:
    """Generate pairs of IDs whose names are equal after deleting at most one character from each.

    A pair's score depends only on its comparison pattern, so IDs are blocked on name plus every
    subset of attributes, and each is paired with the minimum and maximum ID of each of its blocks.
    Any two such IDs are then paired directly or via a third that shares all their common attributes.
    Clustering later takes the transitive closure, so n IDs with the same name need only O(n) pairs.
    """
    attributes = ("country", "salesperson_id", "product_id")
    purchase_profiles = profiles.select("customer_id", "salesperson_id", "product_id")
    blocks = (
        F.struct(
            F.xxhash64(F.lit(" ".join([name_key, *subset])), name_key, *subset).alias(
                "block"
            ),
            F.lit(name_key == "spelling").alias("is_same"),
            F.lit(not subset).alias("by_name_alone"),
        )
        for name_key in ("spelling", "variant")
        for size in range(len(attributes) + 1)
        for subset in combinations(attributes, size)
    )
    members = (
        lookup_join(variants, purchase_profiles, ["customer_id"])
        .select("*", F.inline(F.array(*blocks)))
        .where("variant = spelling OR NOT is_same")
    )
    # Force a sort-merge join: Spark underestimates the exploded blocks and would broadcast them.
    id_bounds = F.array(F.min("customer_id"), F.max("customer_id")).alias("ends")
    pairs = lookup_join(
        members, members.groupBy("block").agg(id_bounds).hint("merge"), ["block"]
    )
    pairs = pairs.withColumn("end", F.explode("ends")).where("end != customer_id")
    id_columns = ("end", "customer_id")
    strongest_level = F.min(F.expr("2 * int(is_short) + int(NOT is_same)"))
    return pairs.groupBy(
        F.least(*id_columns).alias("id_a"), F.greatest(*id_columns).alias("id_b")
    ).agg(
        F.lit(list(NAME_AGREEMENT_LEVELS))[strongest_level].alias("names"),
        F.bool_or("by_name_alone").alias("by_name_alone"),
    )


def _estimate_chance_agreement(profiles: DataFrame) -> dict[str, float]:
    """Estimate each attribute's u-probability (agreement rate in random pairs) from value counts.

    A pair that shares several countries is counted once per country, which is conservative.
    """
    values = (F.col("countries"), F.array("salesperson_id"), F.array("product_id"))
    values_by_attribute = F.map_from_arrays(
        F.lit(list(COMPARISON_COLUMNS)),
        F.array(*(value.cast("array<string>") for value in values)),
    )
    value_counts = (
        profiles.select(F.explode(values_by_attribute).alias("evidence", "values"))
        .select("evidence", F.posexplode("values").alias("position", "value"))
        .dropna()
        .groupBy("evidence", "value")
        .agg(
            F.expr("double(count(*)) AS holders"),
            F.expr("count_if(position = 0) AS customers"),
        )
    )
    totals = value_counts.groupBy("evidence").agg(
        F.expr("sum(holders * (holders - 1))"), F.sum("customers")
    )
    rates = {
        name: _smoothed_proportion(agreeing_pairs, n * (n - 1))
        for name, agreeing_pairs, n in totals.collect()
    }
    return {
        name: rates.get(name, _smoothed_proportion(0, 0)) for name in COMPARISON_COLUMNS
    }


def _compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a boolean comparison column per attribute, null if either ID is missing the attribute."""
    profile = F.struct("countries", "salesperson_id", "product_id")
    for side in ("a", "b"):
        side_profiles = profiles.select(
            F.col("customer_id").alias(f"id_{side}"), profile.alias(side)
        )
        pairs = lookup_join(pairs, side_profiles, [f"id_{side}"])
    a, b = F.col("a"), F.col("b")
    both_have_country = F.array_size(a["countries"]) * F.array_size(b["countries"]) > 0
    comparisons: list[Column] = [
        F.when(both_have_country, F.arrays_overlap(a["countries"], b["countries"])),
        a["salesperson_id"] == b["salesperson_id"],
        a["product_id"] == b["product_id"],
    ]
    return pairs.withColumns(dict(zip(COMPARISON_COLUMNS, comparisons))).drop("a", "b")


@dataclass(frozen=True)
class _MatchParameters:
    """Match priors per name agreement level, and m- and u-probabilities per attribute."""

    matches: dict[str, float]
    in_matches: dict[str, float]
    by_chance: dict[str, float]

    def probability(self, pattern: Row) -> float:
        def compute_likelihood(rates: dict[str, float]) -> float:
            observed = [
                name for name in COMPARISON_COLUMNS if pattern[name] is not None
            ]
            return math.prod(
                rates[name] if pattern[name] else 1 - rates[name] for name in observed
            )

        prior = self.matches[pattern.names]
        joint_match_prob = prior * compute_likelihood(self.in_matches)
        return joint_match_prob / (
            joint_match_prob + (1 - prior) * compute_likelihood(self.by_chance)
        )


def _smoothed_proportion(count: float, total: float) -> float:
    """Return a Laplace-smoothed proportion strictly between 0 and 1, or 0.5 if there is no data."""
    return min((count + 1) / (total + 2), 1 - 1e-9)


def _fit_em(patterns: Sequence[Row], u_probs: dict[str, float]) -> list[tuple]:
    """Run expectation-maximization on the comparison pattern counts (a few hundred rows).

    Pairs found only by blocking on an attribute would inflate its agreement rate, so they are
    scored but excluded from training.
    """

    def estimate_m_probs(
        weighted_patterns: list[tuple[Row, float]],
    ) -> dict[str, float]:
        return {
            name: _smoothed_proportion(
                sum(weight for pattern, weight in weighted_patterns if pattern[name]),
                sum(
                    weight
                    for pattern, weight in weighted_patterns
                    if pattern[name] is not None
                ),
            )
            for name in COMPARISON_COLUMNS
        }

    patterns = sorted(patterns, key=repr)
    training_patterns = [pattern for pattern in patterns if pattern.by_name_alone]
    initial_m_probs = {**u_probs, "same_country": 0.95}
    params = _MatchParameters(
        dict.fromkeys(NAME_AGREEMENT_LEVELS, 0.5), initial_m_probs, u_probs
    )
    for _ in range(_EM_ITERATIONS):
        expected_matches = [
            (p, p["count"] * params.probability(p)) for p in training_patterns
        ]
        priors = {
            level: _smoothed_proportion(
                sum(weight for p, weight in expected_matches if p.names == level),
                sum(p["count"] for p in training_patterns if p.names == level),
            )
            for level in params.matches
        }
        params = _MatchParameters(priors, estimate_m_probs(expected_matches), u_probs)
    posteriors = {
        (p.names, *(p[name] for name in COMPARISON_COLUMNS)): params.probability(p)
        for p in patterns
    }
    return [
        (*pattern_key, probability) for pattern_key, probability in posteriors.items()
    ]
