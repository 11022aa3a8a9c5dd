"""Probabilistic record linkage for customers (Fellegi and Sunter, 1969).

Candidate pairs agree on names and birth date apart from at most one data entry error. Agreement on a rare value
carries more weight than on a common one. The per-field agreement rates of true matches (m-probabilities) and the
number of matches are estimated without labels by expectation maximisation (EM).
"""

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    exp,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    nullif,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    translate,
    when,
)

from cupel.functions import UNKNOWN, code_of, parse_integer
from cupel.identity.duplicates import people
from cupel.operators.components import connected_components
from cupel.operators.similarity import find_pairs_within_one_edit
from cupel.operators.skew import find_hot_keys, skewed_join
from cupel.scratch import store

MATCH_FIELDS = ("first_name", "last_name", "birthdate", "country")
SAME = "same"
CLOSE = "close"
DIFFERENT = "different"
MISSING = "missing"

# Priors that initialise EM and smooth its estimates when there are few candidate pairs.
_PRIOR_RATES = {SAME: 0.85, CLOSE: 0.1, DIFFERENT: 0.05}
_PRIOR_WEIGHT = 5

# EM has converged when the parameters change by less than this between iterations.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds that two random customers match, and m-probabilities by field and comparison level."""

    prior: float
    rates: dict[str, dict[str, float]]

    @property
    def parameters(self) -> list[float]:
        """The prior and all rates as a flat list."""
        return [
            self.prior,
            *(
                rate
                for level_rates in self.rates.values()
                for rate in level_rates.values()
            ),
        ]


def match_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    threshold: float = 0.9,
) -> DataFrame:
    """Return candidate pairs of silver customers with per-field comparison levels and a ``match_probability``.

    Pairs that reach ``threshold`` get a ``master_id`` to merge under: the minimum id in their connected component.
    Customers with identical profiles are each paired with the lowest id among them, not with one another.
    A pair is ``ambiguous`` if one side has no birth date and could equally match same-name customers with different
    birth dates. Its probability is capped at one over the number of those dates, and it is not merged.
    """
    profiles = store(
        _with_frequency_weights(
            store(_build_profiles(customers, demographics, locations))
        )
    )
    comparisons = store(_compare_pairs(_generate_candidate_pairs(profiles), profiles))
    # Round the rarity so that the number of collected patterns does not depend on the number of pairs.
    patterns = (
        comparisons.groupBy(*MATCH_FIELDS, F.round("rarity").alias("rarity"))
        .count()
        .collect()
    )
    probability = _match_probability(_learn(patterns, profiles.count()))

    scored_pairs = comparisons.select(
        col("id_a").alias("customer_id_a"),
        col("id_b").alias("customer_id_b"),
        *MATCH_FIELDS,
        least(probability, 1 / (col("rivals") + 1)).alias("match_probability"),
        (col("rivals") > 0).alias("ambiguous"),
    )
    is_match = (col("match_probability") >= threshold) & ~col("ambiguous")
    master_ids = connected_components(
        scored_pairs.filter(is_match).select("customer_id_a", "customer_id_b")
    )
    joined = scored_pairs.join(
        master_ids.toDF("customer_id_b", "master_id"), "customer_id_b", "left"
    )
    return joined.select(
        *scored_pairs.columns, when(is_match, col("master_id")).alias("master_id")
    )


def _normalize_name(column_name: str) -> Column:
    """Strip accents and non-letter characters from a lowercase name. Return null if no letters remain."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in range(0xE0, 0x180)
    }
    accent_map = {
        letter: base
        for letter, base in base_chars.items()
        if letter != base and letter.islower()
    }
    unaccented = translate(
        column_name, "".join(accent_map), "".join(accent_map.values())
    )
    return nullif(regexp_replace(unaccented, r"\P{L}", ""), lit(""))


def _build_profiles(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    locations_by_customer = locations.filter(col("cntry") != UNKNOWN).groupBy(
        parse_integer(col("cid")).alias("customer_id")
    )
    countries = locations_by_customer.agg(F.min(code_of(col("cntry"))).alias("country"))
    return (
        people(customers, demographics)
        .join(countries, "customer_id", "left")
        .select(
            col("customer_id").alias("id"),
            _normalize_name("first_name").alias("first_name"),
            _normalize_name("last_name").alias("last_name"),
            col("birthdate").cast("string"),
            "country",
        )
    )


def _with_frequency_weights(profiles: DataFrame) -> DataFrame:
    """Add a ``<field>_rarity`` weight per field: the negative log of the value's relative frequency."""
    profile_count = max(profiles.count(), 1)
    weighted = profiles
    for field in MATCH_FIELDS:
        weights = profiles.groupBy(field).agg(
            (-log(F.count("*") / profile_count)).alias(f"{field}_rarity")
        )
        weighted = skewed_join(
            weighted, weights, field, "left", left_hot=find_hot_keys(profiles, field)
        )
    return weighted


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return ``id_a`` and ``id_b`` for customers that have both names and differ by at most one data entry error."""
    first_name = col("first_name")
    last_name = col("last_name")
    birthdate = col("birthdate")
    named_profiles = profiles.filter(first_name.isNotNull() & last_name.isNotNull())
    distinct_profiles = (
        named_profiles.filter(birthdate.isNotNull())
        .groupBy(*MATCH_FIELDS)
        .agg(F.min("id").alias("id"))
    )

    def build_blocking_rule(
        rule_id: int, blocking_keys: Sequence[Column], text: Column
    ) -> Column:
        return struct(
            concat_ws("|", lit(rule_id), *blocking_keys).alias("block"),
            text.alias("text"),
        )

    # Allow a typo in any one field, or an anagram of the full name to catch transposed letters and swapped names.
    sorted_letters = array_join(
        sort_array(split(concat(first_name, last_name), "")), ""
    )
    blocking_rules = [
        build_blocking_rule(0, [birthdate, first_name], last_name),
        build_blocking_rule(1, [birthdate, last_name], first_name),
        build_blocking_rule(2, [first_name, last_name], birthdate),
        build_blocking_rule(3, [birthdate, sorted_letters], lit("")),
    ]
    blocks = store(distinct_profiles.select("id", inline(array(*blocking_rules))))
    fuzzy_pairs = find_pairs_within_one_edit(blocks, "id", ["block"], "text").select(
        "id_a", "id_b"
    )

    signatures = named_profiles.select(
        "id", to_json(struct(*MATCH_FIELDS)).alias("profile")
    )
    signature_groups = signatures.groupBy("profile").agg(
        F.min("id").alias("original"), F.count("*").alias("ids")
    )
    exact_duplicates = skewed_join(
        signatures, signature_groups.filter(col("ids") > 1), "profile"
    ).filter(col("original") < col("id"))
    unambiguous_pairs = (
        fuzzy_pairs.union(exact_duplicates.select("original", "id"))
        .distinct()
        .withColumn("rivals", lit(0))
    )
    return store(
        unambiguous_pairs.union(_pair_profiles_without_birthdate(named_profiles))
    )


def _pair_profiles_without_birthdate(named_profiles: DataFrame) -> DataFrame:
    """Pair each distinct profile that has no birth date with one same-name candidate, if there is one.

    Prefer the lowest id with a birth date in the same country, then in any country, then the lowest id without a
    birth date. The last column, used as ``rivals``, counts the other birth dates in the group it was chosen from.
    """
    name_columns = ["first_name", "last_name"]
    birthdate = col("birthdate")
    dated_id = when(birthdate.isNotNull(), col("id"))
    dated_candidate = when(
        F.min(dated_id).isNotNull(),
        struct(F.min(dated_id).alias("id"), count_distinct(birthdate).alias("dates")),
    )
    country_candidates = named_profiles.groupBy(*name_columns, "country").agg(
        F.min(when(birthdate.isNull(), col("id"))).alias("undated"),
        dated_candidate.alias("at_home"),
    )
    undated_candidate = struct(
        F.min("id").alias("id"), lit(1).cast("bigint").alias("dates")
    )
    global_candidates = named_profiles.groupBy(name_columns).agg(
        coalesce(dated_candidate, undated_candidate).alias("anywhere")
    )
    candidate = coalesce(when(col("country").isNotNull(), col("at_home")), "anywhere")
    pairs = country_candidates.join(global_candidates, name_columns).filter(
        col("undated") != candidate["id"]
    )
    return pairs.select(
        least("undated", candidate["id"]),
        greatest("undated", candidate["id"]),
        candidate["dates"] - 1,
    )


def _compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each pair's comparison level per field, and a ``rarity`` score for how unlikely chance agreement is."""
    joined = pairs
    for side in "ab":
        side_profiles = profiles.select(
            col("id").alias(f"id_{side}"), struct("*").alias(side)
        )
        joined = skewed_join(
            joined,
            side_profiles,
            f"id_{side}",
            left_hot=find_hot_keys(pairs, f"id_{side}"),
        )

    def compare_field(field: str) -> Column:
        value_a = col("a")[field]
        value_b = col("b")[field]
        is_anagram = sort_array(split(value_a, "")) == sort_array(split(value_b, ""))
        is_close = (levenshtein(value_a, value_b) == 1) | is_anagram
        if field.endswith("_name"):
            is_close |= (col("a.first_name") == col("b.last_name")) & (
                col("a.last_name") == col("b.first_name")
            )
        is_missing = value_a.isNull() | value_b.isNull()
        return (
            when(is_missing, MISSING)
            .when(value_a == value_b, SAME)
            .when(is_close, CLOSE)
            .otherwise(DIFFERENT)
        )

    def compute_rarity(field: str) -> Column:
        min_rarity = least(col("a")[f"{field}_rarity"], col("b")[f"{field}_rarity"])
        return when(col(field).isin(SAME, CLOSE), min_rarity).otherwise(0.0)

    comparisons = joined.withColumns(
        {field: compare_field(field) for field in MATCH_FIELDS}
    )
    return comparisons.select(
        "id_a",
        "id_b",
        "rivals",
        *MATCH_FIELDS,
        sum(map(compute_rarity, MATCH_FIELDS)).alias("rarity"),
    )


def _learn(patterns: Sequence[Row], customer_count: int) -> MatchModel:
    total_pairs = max(customer_count * (customer_count - 1) / 2, 1)

    def estimate_model(match_counts: Sequence[float]) -> MatchModel:
        rates = {}
        for field in MATCH_FIELDS:
            level_counts = {
                level: rate * _PRIOR_WEIGHT for level, rate in _PRIOR_RATES.items()
            }
            for pattern, expected_count in zip(patterns, match_counts, strict=True):
                if pattern[field] != MISSING:
                    level_counts[pattern[field]] += expected_count
            rates[field] = {
                level: count / sum(level_counts.values())
                for level, count in level_counts.items()
            }
        return MatchModel(math.log((sum(match_counts) + 1) / total_pairs), rates)

    def compute_expected_matches(model: MatchModel, pattern: Row) -> float:
        log_likelihood = sum(
            math.log(model.rates[field].get(pattern[field], 1.0))
            for field in MATCH_FIELDS
        )
        return pattern["count"] / (
            1 + math.exp(-(model.prior + pattern.rarity + log_likelihood))
        )

    model = estimate_model([pattern["count"] / 2 for pattern in patterns])
    while True:
        previous_model, model = model, estimate_model(
            [compute_expected_matches(model, pattern) for pattern in patterns]
        )
        if math.dist(previous_model.parameters, model.parameters) < _TOLERANCE:
            return model


def _match_probability(model: MatchModel) -> Column:
    log_odds = col("rarity") + model.prior
    for field, rates in model.rates.items():
        log_likelihoods = (
            when(col(field) == level, math.log(rate)) for level, rate in rates.items()
        )
        log_odds += coalesce(*log_likelihoods, lit(0.0))
    return 1 / (1 + exp(-log_odds))
