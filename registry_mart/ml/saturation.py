"""Fit a logistic growth curve to each state's fleet size and report only the identifiable parameters."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.analytics.trends import fill_missing_months
from registry_mart.functions.calendar import utc_month_start
from registry_mart.ml.curves import fit_logistic
from registry_mart.operators.relational import group_count, require_not_null
from registry_mart.plans.states import select_max_population_estimates

FIT_SCHEMA = """
    state string, first_month date, months int, vehicles bigint, status string, least_ceiling double,
    growth_rate double, relative_error double, ceiling double, midpoint double"""


def fit_saturation(
    purchases: DataFrame, states: DataFrame, vehicle: str = "vehicle_id"
) -> DataFrame:
    """Estimate each state's final fleet size from the month each ``vehicle`` was first purchased there.

    Every state gets ``least_vehicles``, a 99% lower confidence bound on its final fleet size, and a ``status``:

    - ``determined``: growth has measurably slowed. The curve levels off at ``saturation_vehicles`` and grows
      fastest in ``peak_month``; ``growth_rate`` is its initial monthly rate.
    - ``undetermined``: a constant ``growth_rate`` fits as well as any curve, so there is no saturation estimate.
    - ``one_month``: there is too little data to estimate even a growth rate.
    """
    first_seen = (
        require_not_null(purchases, ["state", "registered_at"])
        .groupBy("state", vehicle)
        .agg(utc_month_start(F.min("registered_at")).alias("month_start"))
    )
    monthly_counts = fill_missing_months(
        group_count(first_seen, ["state", "month_start"], "added"), "added"
    )

    def fit_state(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        first_row = pdf.iloc[0]
        added = pdf["added"].to_numpy()
        return pd.DataFrame(
            [
                (
                    first_row["state"],
                    first_row["month_start"],
                    len(added),
                    added.sum(),
                    *fit_logistic(added),
                )
            ]
        )

    valid_population = F.when(F.col("population") > 0, F.col("population"))
    return (
        monthly_counts.groupBy("state")
        .applyInPandas(fit_state, FIT_SCHEMA)
        .join(select_max_population_estimates(states), "state", "left")
        .select(
            "state",
            "months",
            "vehicles",
            "population",
            "status",
            "growth_rate",
            F.col("least_ceiling").alias("least_vehicles"),
            (F.col("least_ceiling") / valid_population).alias("least_per_head"),
            F.col("ceiling").alias("saturation_vehicles"),
            (F.col("ceiling") / valid_population).alias("saturation_per_head"),
            F.add_months("first_month", F.floor("midpoint").cast("int")).alias(
                "peak_month"
            ),
            "relative_error",
        )
    )
