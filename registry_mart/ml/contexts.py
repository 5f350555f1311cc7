"""Shared training and scoring logic for the two record-level models.

Both learn a statistic per *context*: a combination of feature values, such as vehicle model and
year. Contexts are nested from general to specific, so a record with rare, malformed or unseen
values backs off to a more general one. A model is a table with one row per context, keyed by a
64-bit hash. It can be stored like any other table, and training is deterministic.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.numbers import known_amount
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import distinct_rows
from registry_mart.schemas import BATTERY, PLUG_IN
from registry_mart.workspace import checkpoint

# One in this many vehicles is held out for evaluation, along with all of its records.
HOLDOUT_MODULUS = 5

# Relative error of the approximate distinct count of training records, which avoids a deduplication shuffle.
APPROX_COUNT_ERROR = 0.1

Context = tuple[str, ...]
Estimator = Callable[[Mapping[Context, Column]], Column]


class Examples:
    """Registrations prepared for training and predicting ``label``.

    Records with identical values for all features in ``contexts`` form one *case*. There are far fewer
    cases than records, so training and scoring run on cases, and predictions are joined back to records.
    """

    def __init__(
        self, registrations: DataFrame, label: str, contexts: Sequence[Context]
    ):
        features = tuple(sorted({name for context in contexts for name in context}))
        self._label = label
        self._contexts = contexts
        self._records = _prepare_features(registrations, label).withColumn(
            "case", _key(features)
        )
        training_label = F.when(F.col("data_split") == "train", F.col(label)).alias(
            label
        )
        record_count = F.approx_count_distinct("record_id", APPROX_COUNT_ERROR).alias(
            "count"
        )
        counts = self._records.groupBy(*features, training_label).agg(record_count)
        self._cases = checkpoint(counts.withColumn("case", _key(features)))

    def training_counts(self) -> DataFrame:
        """Return the training record ``count`` per case and label, exploded to one row per ``context`` key."""
        context_keys = F.array(*map(_key, self._contexts))
        return self._cases.filter(F.isnotnull(self._label)).withColumn(
            "context", F.explode(context_keys)
        )

    def scored(
        self, model: DataFrame, estimator: Estimator, out: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return deduplicated records with ``data_split``, the ``keep`` columns and the prediction in column ``out``.

        ``estimator`` receives the model's row for each context as a struct, which is null for unseen contexts.
        """
        lookup = prepare_lookup(
            model.select(
                "context", F.struct(*model.drop("context").columns).alias("learned")
            )
        )
        cases, context_stats = self._cases, {}
        for index, context in enumerate(self._contexts):
            cases = _join_context_stats(cases, lookup, context).withColumnRenamed(
                "learned", f"learned_{index}"
            )
            context_stats[context] = F.col(f"learned_{index}")
        predictions = prepare_lookup(
            cases.groupBy("case").agg(F.max(estimator(context_stats)).alias(out))
        )
        records = distinct_rows(
            self._records, ["case", "record_id", "data_split", *keep]
        )
        return records.join(predictions, "case").drop("case")


def band(amount: Column | str, per_doubling: int) -> Column:
    """Return the log-scale bin index of ``amount``, with ``per_doubling`` bins per power of two."""
    return F.floor(F.log2(amount) * per_doubling)


def _prepare_features(registrations: DataFrame, label: str) -> DataFrame:
    """Derive the feature columns, with nulls for unknown values, and assign the ``data_split`` for ``label``."""
    vehicle_type = F.col("electric_vehicle_type")
    is_holdout = F.col("vehicle_id") % HOLDOUT_MODULUS == 0
    return registrations.select(
        "record_id",
        "vehicle_id",
        F.lower("make").alias("make"),
        F.lower("model").alias("model"),
        "model_year",
        F.when(vehicle_type.isin(BATTERY, PLUG_IN), vehicle_type == BATTERY).alias(
            "is_battery"
        ),
        known_amount("electric_range").alias("known_miles"),
        band(known_amount("base_price"), per_doubling=8).alias("price_band"),
    ).withColumns(
        {
            "range_octave": band("known_miles", per_doubling=1),
            "range_band": band("known_miles", per_doubling=2),
            "data_split": F.when(F.isnull(label), "unlabelled")
            .when(is_holdout, "test")
            .otherwise("train"),
        }
    )


def _join_context_stats(
    cases: DataFrame, lookup: DataFrame, context: Context
) -> DataFrame:
    matches_context = F.col("context") == _key(context)
    if not context:
        return cases.withColumn(
            "learned", lookup.filter(matches_context).agg(F.first("learned")).scalar()
        )
    return cases.join(lookup, matches_context, "left").drop("context")


def _key(context: Context) -> Column:
    """Hash a row's values for ``context``. Column names are included so that a null cannot shift other values."""
    hash_inputs = ["'context'", *(f"'{name}', {name}" for name in context)]
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")
