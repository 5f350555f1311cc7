"""Column expressions for strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, matching CSV semantics. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces into one."""
    return F.regexp_replace(F.trim(text), " +", " ")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated and in order, or null if there are none."""
    return null_if_empty(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        )
    )
