"""Classify vehicles as battery electric or plug-in hybrid.

The classifier is naive Bayes over two feature groups: electric range, and vehicle model with price.
Within each group, a context's share of battery vehicles is shrunk towards that of its parent context.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.ml.contexts import Context, Examples
from registry_mart.schemas import BATTERY, PLUG_IN

GLOBAL_CONTEXT = ()
RANGE_CONTEXTS = (("range_octave",), ("range_band",))
MODEL_CONTEXTS = (("model",), ("make", "model"), ("make", "model", "price_band"))
CONTEXTS = (GLOBAL_CONTEXT, *RANGE_CONTEXTS, *MODEL_CONTEXTS)

# Weight of the parent context's prior, as a pseudo-count of records.
PRIOR_RECORDS = 8


def examples(registrations: DataFrame) -> Examples:
    """Prepare the registrations as input to :func:`fit` and :func:`predict`."""
    return Examples(registrations, "is_battery", CONTEXTS)


def fit(dataset: Examples) -> DataFrame:
    """Count the training records and the battery vehicles among them per context."""
    battery_count = F.sum(F.col("count") * F.col("is_battery").cast("int"))
    return (
        dataset.training_counts()
        .groupBy("context")
        .agg(F.sum("count").alias("records"), battery_count.alias("batteries"))
    )


def predict(dataset: Examples, model: DataFrame) -> DataFrame:
    """Return each record's ``data_split``, ``predicted_type`` and ``battery_probability``."""
    predicted_type = F.when(F.col("battery_probability") >= 0.5, BATTERY).otherwise(
        PLUG_IN
    )
    return dataset.scored(
        model, _battery_probability, out="battery_probability"
    ).select(
        "record_id",
        "data_split",
        predicted_type.alias("predicted_type"),
        "battery_probability",
    )


def _battery_probability(learned: Mapping[Context, Column]) -> Column:
    def log_odds(contexts: Iterable[Context]) -> Column:
        probability = F.lit(0.5)
        for counts in (learned[context] for context in (GLOBAL_CONTEXT, *contexts)):
            battery_count = F.zeroifnull(counts["batteries"])
            record_count = F.zeroifnull(counts["records"])
            # Additive smoothing of 0.5 per class keeps the probability strictly between 0 and 1.
            probability = (battery_count + PRIOR_RECORDS * probability + 0.5) / (
                record_count + PRIOR_RECORDS + 1
            )
        return -F.log(1 / probability - 1)

    posterior_log_odds = (
        log_odds(RANGE_CONTEXTS) + log_odds(MODEL_CONTEXTS) - log_odds(())
    )
    return 1 / (1 + F.exp(-posterior_log_odds))
