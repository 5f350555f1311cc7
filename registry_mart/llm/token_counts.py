"""Count tokens per document in flat token files, which have separators but no index.

Files are split into fixed-size blocks so that many tasks can scan one file in parallel. A document may start
many blocks before its separator; a prefix scan over one summary row per block finds its start offset.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_mart.workspace import checkpoint_to_parquet

BLOCKS_PER_TASK = 16


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list ``(path, length)`` of files under ``directory`` that match ``pattern``, without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(directory).select("path", "length")


def count_tokens(
    files_df: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 4 << 20
) -> DataFrame:
    """Return one row per document in ``files_df (path, length)``, reading tokens as the NumPy type ``dtype``.

    Each row has the ``path``, the document's zero-based ``number`` in the file, its ``start`` token offset, its
    ``n_tokens`` excluding the separator, and whether it is ``terminated`` by one. Adjacent separators delimit an
    empty document. Tokens after a file's last separator form an unterminated document, in which a truncated
    final token is counted. Empty files and rows containing a null produce no documents, duplicate paths are
    read once, and other columns are ignored. Tasks open the files through Arrow filesystems.
    A document may span multiple blocks. Empty input returns an empty result.
    """
    token_bytes = np.dtype(dtype).itemsize
    if not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"{separator} is not a token of type {dtype}")

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                filesystem, file_path = resolve_arrow_path(block["path"])
                with filesystem.open_input_file(file_path) as file:
                    data = file.read_at(
                        (block["end"] - block["first"]) * token_bytes,
                        block["first"] * token_bytes,
                    )
                offsets = block["first"] + np.flatnonzero(
                    np.frombuffer(data, dtype, len(data) // token_bytes) == separator
                )
                yield batch.slice(row, 1).append_column(
                    "found", pa.ListArray.from_arrays([0, len(offsets)], offsets)
                )

    blocks_df = _split_into_blocks(files_df, token_bytes, block_tokens)
    scanned_df = blocks_df.mapInArrow(
        find_separators,
        "path string, first bigint, end bigint, is_last boolean, found array<bigint>",
    )
    summary_cols = {
        "n_found": F.size("found"),
        "last_found": F.try_element_at("found", F.lit(-1)),
    }
    return _merge_block_results(
        checkpoint_to_parquet(scanned_df.withColumns(summary_cols))
    )


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", re.sub("^/", "file:/", path)), safe=":/@")
    )


def _split_into_blocks(
    files_df: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Split files into blocks covering the token range ``[first, end)``, repartitioned across tasks."""
    n_tokens, first = F.col("tokens"), F.col("first")
    file_sizes_df = (
        files_df.groupBy("path")
        .agg(F.ceil(F.max("length") / token_bytes).alias("tokens"))
        .dropna()
        .filter(n_tokens > 0)
    )
    block_starts_df = file_sizes_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), n_tokens - 1, F.lit(block_tokens)))
    )
    end = F.least(first + block_tokens, n_tokens)
    blocks_df = checkpoint_to_parquet(
        block_starts_df.select(
            "path", "first", end.alias("end"), (end == n_tokens).alias("is_last")
        )
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return blocks_df.repartition(
        max(parallelism, blocks_df.count() // BLOCKS_PER_TASK), "path", "first"
    )


def _merge_block_results(blocks_df: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_scan_df = blocks_df.select(
        "path",
        "first",
        F.zeroifnull(F.sum("n_found").over(preceding_window)).alias("n_before"),
        F.coalesce(F.max("last_found").over(preceding_window), F.lit(-1)).alias(
            "last_before"
        ),
    )
    end, stop = F.col("end"), F.col("stop")
    is_unterminated = F.col("is_last") & ~F.equal_null("last_found", end - 1)
    stops = F.when(is_unterminated, F.array_append("found", end)).otherwise(
        F.col("found")
    )
    extents = F.arrays_zip(
        F.array_prepend("found", F.col("last_before")).alias("previous"),
        stops.alias("stop"),
    )
    return (
        blocks_df.join(prefix_scan_df, ["path", "first"])
        .select(
            "path", "end", "n_before", F.posexplode(extents).alias("place", "extent")
        )
        .select("*", "extent.*")
        .filter(stop.isNotNull())
        .select(
            "path",
            (F.col("n_before") + F.col("place")).alias("number"),
            (F.col("previous") + 1).alias("start"),
            (stop - F.col("previous") - 1).alias("n_tokens"),
            (stop < end).alias("terminated"),
        )
    )
