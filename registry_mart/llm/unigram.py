"""Smoothed unigram model of a corpus, used as a baseline for language models.

Each text is tokenized into ASCII-lowercased words followed by one end token. The most frequent words
(the *head*) are broadcast. The rest (the *tail*) use a shuffle join, which is then free of hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.frames import unique_column_name, sanitize_text
from registry_mart.llm.words import Words, chunk_texts
from registry_mart.workspace import checkpoint_to_parquet

# Whitespace, so it cannot collide with a real word.
END_TOKEN = "\n"

BYTES_PER_ENTRY = 16
BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class UnigramModel:
    """The ``head`` and ``tail`` tables of ``(token, count)`` rows, with the total and distinct token counts."""

    head: pa.Table
    tail: DataFrame
    tokens: int
    distinct: int
    smoothing: float


def fit_unigram(
    docs: DataFrame, smoothing: float = 0.1, head_bytes: int = 8 << 20
) -> UnigramModel:
    """Count tokens over the full ``text`` of each row. Nulls are treated as empty, and rows are not deduplicated."""
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    frequency_bin = F.floor(F.log2("count") * BINS_PER_DOUBLING)
    entry_bytes = F.octet_length("token") + BYTES_PER_ENTRY
    histogram = counts.groupBy(frequency_bin.alias("grade")).agg(
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.sum(entry_bytes).alias("size"),
    )
    bins = sorted(histogram.collect(), reverse=True)
    head_bins = [
        row.grade
        for row, size in zip(bins, accumulate(row.size for row in bins))
        if size <= head_bytes
    ]
    in_head = (frequency_bin >= min(head_bins, default=math.inf)) | (
        F.col("token") == END_TOKEN
    )
    totals = sum(row.tokens for row in bins), sum(row.words for row in bins)
    return UnigramModel(
        counts.filter(in_head).toArrow(), counts.filter(~in_head), *totals, smoothing
    )


def score_unigram(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Add tail tokens to the partial ``baseline`` that :func:`~.encoding.encode_texts` computed with the same model.

    Replaces ``baseline`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, the text's log10
    probability with one extra vocabulary entry for all out-of-vocabulary words. Rows are scored independently.
    Other columns are preserved unless they share a name with an output column.
    """
    baseline = F.col("baseline")
    tail_col = unique_column_name(encoded, "_tail")
    tail_tokens = encoded.select(
        "baseline.row", F.explode(F.split("baseline.tail", " ")).alias("token")
    )
    gain = F.sum(F.log10(1 + F.col("count") / model.smoothing)).alias("gain")
    tail_stats = (
        tail_tokens.join(model.tail, "token")
        .groupBy("row")
        .agg(F.count("*").alias("n_known"), gain)
    )
    joined = encoded.withColumn("baseline", baseline.dropFields("tail")).join(
        tail_stats.select(F.struct("*").alias(tail_col)),
        baseline["row"] == F.col(tail_col)["row"],
        "left",
    )

    n_known, gain = (
        baseline[name] + F.zeroifnull(F.col(tail_col)[name])
        for name in ("n_known", "gain")
    )
    oov_log_prob = math.log10(
        model.smoothing / (model.tokens + model.smoothing * (model.distinct + 1))
    )
    scores = {
        "n_tokens": baseline["n_tokens"],
        "n_known": n_known,
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": baseline["n_tokens"] * oov_log_prob + gain,
    }
    return joined.withColumns(scores).drop("baseline", tail_col)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.chunked_array(
            [
                Words.split(pc.ascii_lower(texts)).strings()
                for texts in chunk_texts(batch[0])
            ],
            "string",
        )
        token_counts = (
            pa.table({"token": words})
            .group_by("token", use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from token_counts.rename_columns(["token", "count"]).to_batches()
        yield pa.record_batch({"token": [END_TOKEN], "count": [len(batch)]})
