"""Projections, filters, aggregations and sorts used to build the wide tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.numbers import round_exact, whole_number
from registry_mart.functions.text import quoted


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.replace("", None)


def has_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null and non-empty.

    Whitespace-only strings count as values. The predicate compares the source columns directly,
    so Spark can push it down to the scan.
    """
    string_columns = text_columns(df)
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    conditions += [
        f"{quoted(name)} != ''" for name in columns if name in string_columns
    ]
    return F.expr(" AND ".join(conditions) or "true")


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null and non-empty."""
    return df.filter(has_values(df, columns))


def any_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that :func:`require_not_null` drops."""
    return df.filter(~has_values(df, columns))


def select_rename(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select one aliased column per entry. String sources are treated as literal column names."""
    return df.select(
        *(_to_column(source).alias(name) for name, source in mapping.items())
    )


def _to_column(source: Column | str) -> Column:
    return F.col(quoted(source)) if isinstance(source, str) else source


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns case-insensitively, ignoring missing or duplicate names."""
    names_to_drop = {name.lower() for name in columns}
    return df.drop(*(name for name in df.columns if name.lower() in names_to_drop))


def fold_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to Unicode lowercase, without trimming."""
    return df.withColumns({name: F.lower(name) for name in columns})


def parse_integer(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse ``column`` as a 64-bit integer, into ``out`` if given. Malformed values become null."""
    return df.withColumn(out or column, whole_number(column))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of ``columns`` (all by default), treating nulls as equal."""
    return (df.select(*columns) if columns else df).distinct()


def global_sum(df: DataFrame, column: str) -> DataFrame:
    """Sum an integer column into a single ``total`` row, using a decimal to avoid overflow."""
    return df.agg(F.sum(F.col(column).cast("decimal(28, 0)")).alias("total"))


def row_count(df: DataFrame) -> DataFrame:
    """Return the number of rows as a single-row DataFrame with a ``count`` column."""
    return group_count(df, [])


def group_count(
    df: DataFrame, keys: Sequence[Column | str], out: str = "count"
) -> DataFrame:
    """Count rows grouped by ``keys``. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(out))


def fraction_of_total(df: DataFrame, column: str) -> Column:
    """Return each row's fraction of the column total, or null if the total is 0.

    The total is computed in a scalar subquery rather than joined in.
    """
    return F.try_divide(
        F.col(column).cast("double"), global_sum(df, column).scalar().cast("double")
    )


def share_of_total(df: DataFrame, column: str, out: str, scale: int = 1) -> DataFrame:
    """Add each row's percentage of the column total, rounded to ``scale`` decimal places."""
    return df.withColumn(out, round_exact(fraction_of_total(df, column) * 100, scale))


def count_desc_order(keys: Sequence[str], count_column: str = "count") -> list[Column]:
    """Return the sort order for all rankings: count descending, then ``keys`` ascending with nulls last."""
    return [F.desc(count_column), *map(F.asc_nulls_last, keys)]


def order_by_count(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort by count descending. With a ``limit``, each task keeps only its local top N rows."""
    sorted_df = df.orderBy(*count_desc_order(keys))
    return sorted_df if limit is None else sorted_df.limit(limit)
