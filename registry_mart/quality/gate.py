"""Quality gate for publishing a wide table: core columns must exist and key columns must be non-null."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.session import create_local_dataframe
from registry_mart.sources.datasets import parquet_scan

# All core columns are required, but only the keys must be non-null: a state may have no population.
KEY_COLUMNS = ("state", "model_name", "model_year", "manufacturer")
CORE_COLUMNS = (*KEY_COLUMNS, "population", "ratio")


@dataclass(frozen=True)
class QualityReport:
    missing_columns: tuple[str, ...]
    row_count: int
    null_counts: Mapping[str, int]
    bad_rows: int

    @property
    def failure(self) -> str | None:
        """The first failed check, if any. Missing columns take precedence over null values."""
        if self.missing_columns:
            return "missing_columns"
        return "null_values" if self.bad_rows else None

    @property
    def passed(self) -> bool:
        return self.failure is None

    def __str__(self) -> str:
        if self.missing_columns:
            return f"missing columns: {', '.join(self.missing_columns)}"
        if self.bad_rows:
            counts = ", ".join(
                f"{name}: {count}" for name, count in self.null_counts.items() if count
            )
            return f"{self.bad_rows} of {self.row_count} rows have null keys ({counts})"
        return f"all {self.row_count} rows passed"


class QualityError(Exception):
    """Raised when a dataset fails the quality gate. ``report`` holds the details."""

    def __init__(self, report: QualityReport):
        super().__init__(str(report))
        self.report = report


def find_missing_columns(df: DataFrame, columns: Sequence[str]) -> tuple[str, ...]:
    """Return the ``columns`` missing from ``df``. Matching is case-sensitive and ignores types and extra columns."""
    return tuple(name for name in columns if name not in df.columns)


def check_required_columns(
    df: DataFrame, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Return one ``(column_name, present)`` row per required column."""
    missing = find_missing_columns(df, columns)
    rows = [(name, name not in missing) for name in columns]
    return create_local_dataframe(
        df.sparkSession, rows, "column_name string, present boolean"
    )


def check_not_null(df: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Compute ``row_count``, each ``null_<column>`` count and ``bad_rows`` (rows with any null) in one pass."""
    null_checks = {name: F.isnull(name) for name in columns}
    return df.agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(is_null).alias(f"null_{name}")
            for name, is_null in null_checks.items()
        ),
        F.count_if(reduce(operator.or_, null_checks.values(), F.lit(False))).alias(
            "bad_rows"
        ),
    )


def run_quality_checks(
    df: DataFrame,
    required: Sequence[str] = CORE_COLUMNS,
    not_null: Sequence[str] = KEY_COLUMNS,
) -> QualityReport:
    """Run the required-column and not-null checks.

    Nulls are counted in the ``not_null`` columns that exist, even if other columns are missing.
    """
    present_columns = [name for name in not_null if name in df.columns]
    counts = check_not_null(df, present_columns).first()
    null_counts = {name: counts[f"null_{name}"] for name in present_columns}
    return QualityReport(
        find_missing_columns(df, required),
        counts.row_count,
        null_counts,
        counts.bad_rows,
    )


def enforce_quality_checks(
    df: DataFrame,
    required: Sequence[str] = CORE_COLUMNS,
    not_null: Sequence[str] = KEY_COLUMNS,
) -> QualityReport:
    """Call :func:`run_quality_checks` and raise :class:`QualityError` if a check fails."""
    report = run_quality_checks(df, required, not_null)
    if not report.passed:
        raise QualityError(report)
    return report


def check_dataset(spark: SparkSession, path: str) -> QualityReport:
    """Enforce the quality checks on the dataset at ``path``, inferring its schema from the Parquet files."""
    return enforce_quality_checks(parquet_scan(spark, path))


def summarize_quality_checks(
    spark: SparkSession, datasets: Mapping[str, str]
) -> DataFrame:
    """Run the quality checks on the stored datasets ``{name: path}`` and return one summary row for each."""
    rows = []
    for name, path in datasets.items():
        report = run_quality_checks(parquet_scan(spark, path))
        missing = ",".join(report.missing_columns) or None
        null_counts = map(report.null_counts.get, KEY_COLUMNS)
        rows.append(
            (
                name,
                missing,
                report.row_count,
                *null_counts,
                report.bad_rows,
                report.passed,
            )
        )
    null_fields = ", ".join(f"null_{name} bigint" for name in KEY_COLUMNS)
    count_fields = f"row_count bigint, {null_fields}, bad_rows bigint"
    return create_local_dataframe(
        spark,
        rows,
        f"dataset string, missing_columns string, {count_fields}, passed boolean",
    )
