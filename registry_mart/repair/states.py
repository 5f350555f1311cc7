"""Inference of a registration's state from its postal code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.text import matches_fully
from registry_mart.operators.groups import most_frequent, with_group_aggregates
from registry_mart.operators.relational import empty_as_null, group_count
from registry_mart.schemas import POSTAL_CODE_PATTERN
from registry_mart.workspace import checkpoint


def suggest_states(registrations: DataFrame, state_codes: DataFrame) -> DataFrame:
    """For each missing or unknown state within a postal code, suggest that postal code's most frequent state.

    ``donors`` counts the postal code's rows with a non-null state, and ``support`` those with the suggested
    state. Unknown states are counted too, so a real state that is absent from ``state_codes`` is not
    replaced by a neighbouring one.
    """
    counts = group_count(
        empty_as_null(registrations), ["state", "postal_code"], "registrations"
    )
    return suggest_states_from_counts(checkpoint(counts), state_codes)


def suggest_states_from_counts(counts: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Like :func:`suggest_states`, but takes materialized ``registrations`` counts per state and postal code."""
    donor_count = F.when(F.isnotnull("state"), F.col("registrations"))
    suggestions = with_group_aggregates(
        counts.filter(matches_fully("postal_code", POSTAL_CODE_PATTERN)),
        ["postal_code"],
        most_frequent("state", "registrations").alias("suggested_state"),
        F.max(donor_count).alias("support"),
        F.sum(donor_count).alias("donors"),
    )
    unmatched = suggestions.join(
        state_codes, F.col("state") == F.col("code"), "left_anti"
    )
    return unmatched.join(
        state_codes, F.col("suggested_state") == F.col("code"), "left_semi"
    )
