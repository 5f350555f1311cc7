"""Link registrations whose make and model are not in the catalog to the most likely catalog model.

Uses Fellegi-Sunter probabilistic record linkage. Each unlisted spelling is compared with a few
candidate models on make, name, VIN prefixes, years and frequency. Training is unsupervised:
expectation-maximisation learns the match weights from the counts of the comparison patterns.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.edit_distance import edit_distance_join
from registry_mart.operators.groups import top_per_group, with_group_aggregates
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import (
    distinct_rows,
    group_count,
    count_desc_order,
)
from registry_mart.plans.cleaning import (
    filter_valid_registrations,
    clean_vehicle_catalog,
)
from registry_mart.schemas import MODEL_KEY
from registry_mart.session import run_concurrently
from registry_mart.workspace import checkpoint

MAX_EDITS = 2

# Initial m and u probabilities: the frequency of each comparison level, from disagreement to agreement,
# among matches and non-matches. They also act as a prior worth PRIOR_PAIRS observed pairs.
INITIAL_MATCH_PROBABILITIES = {
    "make_level": ((0.02, 0.28, 0.70), (0.70, 0.05, 0.25)),
    "name_level": ((0.02, 0.28, 0.35, 0.35), (0.40, 0.20, 0.25, 0.15)),
    "vin_level": ((0.05, 0.35, 0.60), (0.60, 0.35, 0.05)),
    "year_level": ((0.20, 0.80), (0.40, 0.60)),
    "rarer_level": ((0.05, 0.95), (0.20, 0.80)),
}
PRIOR_PAIRS = 20


def link_to_catalog(
    registrations: DataFrame, vehicle_specs: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return one row per record of an unlisted model, with its best catalog match and the match probability.

    The linked names are null below ``threshold``, since the model may be missing from the catalog.
    """
    valid_registrations = filter_valid_registrations(registrations).withColumn(
        "spelling", F.struct(*MODEL_KEY)
    )
    catalog_rows = clean_vehicle_catalog(vehicle_specs).select(
        F.struct(*MODEL_KEY).alias("model"), "model_year"
    )
    counts, catalog = run_concurrently(
        registrations.sparkSession,
        lambda: checkpoint(
            group_count(valid_registrations, ["spelling", "model_year", "vin_prefix"])
        ),
        lambda: checkpoint(catalog_rows.distinct()),
    )
    pairs = checkpoint(build_comparison_vectors(counts, catalog))
    scored_pairs = pairs.withColumn(
        "probability", fit_link_weights(pairs).probability()
    )

    rank_order = [F.desc("probability"), F.asc("edits"), F.asc("model")]
    accepted_model = F.when(F.col("probability") >= threshold, F.col("model"))
    links = top_per_group(scored_pairs, ["spelling"], rank_order, 1).select(
        "spelling",
        accepted_model["manufacturer"].alias("linked_manufacturer"),
        accepted_model["model_name"].alias("linked_model"),
        F.col("probability").alias("link_probability"),
    )
    link_lookup = (
        _filter_unlisted(counts, catalog)
        .select("spelling")
        .distinct()
        .join(links, "spelling", "left")
    )
    linked = valid_registrations.join(prepare_lookup(link_lookup), "spelling")
    return distinct_rows(
        linked,
        ["record_id", *MODEL_KEY, "model_year", "vin_prefix", *links.columns[1:]],
    )


def build_comparison_vectors(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each unlisted ``spelling`` with each candidate ``model`` and compute their comparison levels."""
    pair_key = ["spelling", "model"]
    unlisted = _filter_unlisted(counts, catalog)
    models = catalog.select("model").distinct()
    spelling_counts = counts.groupBy("spelling").agg(F.sum("count").alias("rows"))

    votes = _vin_votes(counts, unlisted)
    vin_candidates = votes.filter("majority").join(models, "model").select(*pair_key)
    candidates = checkpoint(
        _similar_names(unlisted, models).unionByName(vin_candidates).distinct()
    )
    year_match_counts = (
        candidates.join(catalog, "model")
        .join(unlisted, ["spelling", "model_year"])
        .groupBy(*pair_key)
        .agg(F.sum("count").alias("rows_in_listed_years"))
    )
    pair_features = (
        candidates.join(spelling_counts, "spelling")
        .join(spelling_counts.toDF("model", "model_rows"), "model", "left")
        .join(year_match_counts, pair_key, "left")
        .join(votes.select(*pair_key, "majority"), pair_key, "left")
        .join(
            votes.select("spelling", F.lit(True).alias("has_votes")).distinct(),
            "spelling",
            "left",
        )
        .fillna(0)
    )

    make = _strip_non_alphanumeric("spelling.manufacturer")
    catalog_make = _strip_non_alphanumeric("model.manufacturer")
    name = _strip_non_alphanumeric("spelling.model_name")
    catalog_name = _strip_non_alphanumeric("model.model_name")
    is_similar_make = make.contains(catalog_make) | _is_within_typo_distance(
        make, catalog_make
    )
    has_all_tokens = (
        F.size(
            F.array_except(
                _tokenize("model.model_name"), _tokenize("spelling.model_name")
            )
        )
        == 0
    )
    levels = {
        "make_level": F.when(make == catalog_make, 2).when(is_similar_make, 1),
        "name_level": F.when(name == catalog_name, 3)
        .when(_is_within_typo_distance(name, catalog_name), 2)
        .when(has_all_tokens, 1),
        "vin_level": F.when(F.col("majority"), 2).when(F.isnull("has_votes"), 1),
        "year_level": F.when(2 * F.col("rows_in_listed_years") >= F.col("rows"), 1),
        "rarer_level": F.when(F.col("rows") <= F.col("model_rows"), 1),
    }
    edit_distance = F.levenshtein(name, catalog_name).alias("edits")
    return pair_features.select(
        *pair_key,
        edit_distance,
        *(level.otherwise(0).alias(key) for key, level in levels.items())
    )


def _filter_unlisted(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    return counts.join(
        catalog.select(F.col("model").alias("spelling")), "spelling", "left_anti"
    )


def _vin_votes(counts: DataFrame, unlisted: DataFrame) -> DataFrame:
    """Count one vote per row of an unlisted spelling for the most frequent other spelling with the same VIN prefix."""

    def count_by_prefix(df: DataFrame) -> DataFrame:
        with_prefix = df.filter(F.isnotnull("vin_prefix"))
        return with_prefix.groupBy("vin_prefix", "spelling").agg(
            F.sum("count").alias("count")
        )

    top_spellings = top_per_group(
        count_by_prefix(counts), ["vin_prefix"], count_desc_order(["spelling"]), 2
    )
    first, second = (
        F.max(F.when(F.col("rank_no") == rank, F.col("spelling"))) for rank in (1, 2)
    )
    top_spellings = top_spellings.groupBy("vin_prefix").agg(
        first.alias("first"), second.alias("second")
    )
    other_spelling = F.when(
        F.col("first") == F.col("spelling"), F.col("second")
    ).otherwise(F.col("first"))
    votes = (
        count_by_prefix(unlisted)
        .join(top_spellings, "vin_prefix")
        .groupBy("spelling", other_spelling.alias("model"))
        .agg(F.sum("count").alias("votes"))
        .filter(F.isnotnull("model"))
    )
    votes_with_totals = with_group_aggregates(
        checkpoint(votes), ["spelling"], F.sum("votes").alias("cast")
    )
    return votes_with_totals.withColumn("majority", 2 * F.col("votes") >= F.col("cast"))


def _similar_names(unlisted: DataFrame, models: DataFrame) -> DataFrame:
    """Return pairs where the spelling, or one of its tokens, fuzzy-matches the model's name or its first token."""
    spelling_forms = F.array_union(
        _tokenize("spelling.model_name"),
        F.array(_strip_non_alphanumeric("spelling.model_name")),
    )
    catalog_forms = F.array(
        _strip_non_alphanumeric("model.model_name"),
        F.get(_tokenize("model.model_name"), 0),
    )
    probes = (
        unlisted.select("spelling")
        .distinct()
        .withColumn("form", F.explode(spelling_forms))
    )
    targets = models.withColumn(
        "listed_form", F.explode(F.array_distinct(catalog_forms))
    )
    fuzzy_matches = edit_distance_join(
        probes, targets, "form", "listed_form", MAX_EDITS
    )
    return fuzzy_matches.filter(
        _is_within_typo_distance(F.col("form"), F.col("listed_form"))
    ).select("spelling", "model")


def _is_within_typo_distance(text: Column, target: Column) -> Column:
    """Check that the edit distance is at most ``MAX_EDITS`` and at most one per three characters of ``target``."""
    edit_distance = F.levenshtein(text, target, MAX_EDITS)
    return (edit_distance >= 0) & (3 * edit_distance <= F.length(target))


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(column, F.lit(r"([\p{L}\p{N}]+)"))


def _strip_non_alphanumeric(column: str) -> Column:
    return F.array_join(_tokenize(column), "")


@dataclass(frozen=True)
class LinkWeights:
    """Match weights in log odds: a ``prior``, plus a weight for each level of each comparison."""

    prior: float
    levels: dict[str, list[float]]

    def probability(self) -> Column:
        weight_cols = (
            F.get(F.lit(weights), name) for name, weights in self.levels.items()
        )
        return 1 / (1 + F.exp(-sum(weight_cols, F.lit(self.prior))))


def fit_link_weights(pairs: DataFrame, iterations: int = 100) -> LinkWeights:
    """Fit match weights by expectation-maximisation over the comparison patterns, of which there are at most 144."""
    pattern_counts = np.array(
        sorted(group_count(pairs, list(INITIAL_MATCH_PROBABILITIES)).collect()),
        dtype=np.int64,
    )
    *level_columns, counts = pattern_counts.reshape(
        -1, len(INITIAL_MATCH_PROBABILITIES) + 1
    ).T
    patterns = dict(zip(INITIAL_MATCH_PROBABILITIES, level_columns))

    def estimate_level_probs(
        name: str, prior_probs: tuple[float, ...], pair_counts: np.ndarray
    ) -> np.ndarray:
        smoothed_counts = np.bincount(
            patterns[name], pair_counts, len(prior_probs)
        ) + PRIOR_PAIRS * np.array(prior_probs)
        return smoothed_counts / smoothed_counts.sum()

    match_counts = non_match_counts = np.zeros(len(counts))
    for _ in range(iterations):
        prior = math.log(
            (match_counts.sum() + PRIOR_PAIRS) / (non_match_counts.sum() + PRIOR_PAIRS)
        )
        level_weights = {
            name: np.log(
                estimate_level_probs(name, m_probs, match_counts)
                / estimate_level_probs(name, u_probs, non_match_counts)
            )
            for name, (m_probs, u_probs) in INITIAL_MATCH_PROBABILITIES.items()
        }
        log_odds = prior + sum(
            level_weights[name][patterns[name]] for name in level_weights
        )
        match_counts = counts / (1 + np.exp(-log_odds))
        non_match_counts = counts - match_counts
    return LinkWeights(
        prior, {name: weights.tolist() for name, weights in level_weights.items()}
    )
