"""DataFrame helpers shared by the operators."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from registry_mart.llm.words import CHUNK_BYTES, CHUNK_ROWS, chunk_texts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash key of the columns. Null hashes differently from any string."""
    col_hashes = (
        F.coalesce(F.sha2(F.concat(col).cast("string"), 256), F.lit("null"))
        for col in cols
    )
    return F.unhex(F.substring(F.sha2(F.concat(*col_hashes), 256), 1, 32))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. It receives bounded chunks of complete, non-null texts."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            kernel(chunk).cast(arrow_type)
            for chunk in chunk_texts(texts, chunk_bytes, chunk_rows)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, spark_type)(sanitize_text(text_col))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, to be deserialized once per Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@dataclass(frozen=True)
class _PickleByValue:
    model: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, overwriting any column with the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hash of ``keys``, independent of partitioning.

    Rows are prefiltered by hash on the map side, so only about ``max_rows`` rows are shuffled.
    """
    uniform_hash = F.xxhash64(*keys) / 2.0**64 + 0.5
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 10) / max(df.count(), 1)
    return (
        df.where(uniform_hash <= fraction).orderBy(uniform_hash, *keys).limit(max_rows)
    )
