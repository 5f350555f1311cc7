"""Helpers for joining a large table to an aggregate or lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from registry_mart.functions.text import quoted
from registry_mart.limits import BROADCAST_BYTES
from registry_mart.workspace import checkpoint

BYTES_PER_FIELD = 16


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a join hint based on its estimated size.

    Below the broadcast threshold, the large side is not shuffled, so key skew has no cost.
    Otherwise a sort-merge join is used, and adaptive execution splits skewed partitions.
    That requires a materialized lookup: skew join optimization does not apply when one side
    is an aggregate over the join keys.
    """
    materialized = checkpoint(df)
    size_bytes = materialized.agg(
        F.zeroifnull(F.sum(_estimate_row_bytes(materialized.schema)))
    ).first()[0]
    return materialized.hint(
        "broadcast" if size_bytes < BROADCAST_BYTES.of(df.sparkSession) else "merge"
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    terms = [f"{BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"zeroifnull(octet_length({quoted(field.name)}))")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"zeroifnull(octet_length(to_json({quoted(field.name)})))")
    return F.expr(" + ".join(terms))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on ``keys``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
