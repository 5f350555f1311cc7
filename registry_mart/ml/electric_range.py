"""Estimate electric range as the median of the most specific context with enough training records.

The median minimizes absolute error and is robust to outliers, such as ranges entered ten times too high.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.ml.contexts import Context, Examples, band

# Backoff order, from most specific to most general.
CONTEXTS = (
    ("make", "model", "is_battery", "model_year", "price_band"),
    ("make", "model", "is_battery", "model_year"),
    ("make", "model", "is_battery"),
    ("is_battery", "model_year"),
    ("is_battery",),
    (),
)
MIN_RECORDS = 2

# Bins are about 0.3% wide, so a context has fewer than 8,000 bins regardless of its size.
BINS_PER_DOUBLING = 256


def examples(registrations: DataFrame) -> Examples:
    """Prepare registrations as input to :func:`fit` and :func:`predict`."""
    return Examples(registrations, "known_miles", CONTEXTS)


def fit(data: Examples) -> DataFrame:
    """Compute the median range of the training records per context."""
    bins = (
        data.training_counts()
        .groupBy("context", band("known_miles", BINS_PER_DOUBLING))
        .agg(F.min("known_miles").alias("miles"), F.sum("count").alias("records"))
    )
    window = Window.partitionBy("context")
    record_count = F.sum("records")
    return (
        bins.withColumns(
            {
                "seen": record_count.over(window),
                "so_far": record_count.over(window.orderBy("miles")),
            }
        )
        .filter((F.col("seen") >= MIN_RECORDS) & (2 * F.col("so_far") >= F.col("seen")))
        .groupBy("context")
        .agg(F.min("miles").alias("median_miles"))
    )


def predict(data: Examples, model: DataFrame) -> DataFrame:
    """Return each record's ``data_split``, ``known_miles`` and ``predicted_miles`` (0 if the model is empty)."""
    return data.scored(
        model, _most_specific_median, out="predicted_miles", keep=["known_miles"]
    )


def _most_specific_median(learned: Mapping[Context, Column]) -> Column:
    return F.coalesce(
        *(learned[context]["median_miles"] for context in CONTEXTS), F.lit(0)
    ).cast("double")
