"""The state dimension: population figures by the state codes used in registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.relational import (
    distinct_rows,
    empty_as_null,
    parse_integer,
    share_of_total,
)


def join_state_codes(population: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the state code as ``state`` by exact match on state name; null for unmatched names."""
    code_lookup = empty_as_null(codes).select(
        "state_name", F.col("code").alias("state")
    )
    return population.join(code_lookup, "state_name", "left")


def state_dimension(population: DataFrame, codes: DataFrame) -> DataFrame:
    """Return distinct ``(state, population, ratio)`` rows, where ``ratio`` is the percentage of total population.

    The total covers the whole population table, including duplicates and rows without a state code.
    """
    parsed_df = parse_integer(population, "popestimate2019", out="population")
    shares_df = share_of_total(parsed_df, "population", out="ratio")
    return distinct_rows(
        join_state_codes(shares_df, codes), ("state", "population", "ratio")
    )


def select_max_population_estimates(states: DataFrame) -> DataFrame:
    """Keep the row with the highest population estimate per state, ignoring null codes and populations."""
    valid_df = states.dropna(subset=["state", "population"])
    return valid_df.groupBy("state").agg(
        F.max("population").alias("population"),
        F.max_by("ratio", "population").alias("ratio"),
    )


def get_most_populous_states(states: DataFrame, limit: int) -> list[str]:
    """Return the codes of the ``limit`` most populous states."""
    top_states = (
        select_max_population_estimates(states)
        .orderBy(F.desc("population"), "state")
        .take(limit)
    )
    return [row.state for row in top_states]
