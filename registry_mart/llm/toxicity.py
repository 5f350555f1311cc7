"""Score text toxicity using gradient-boosted trees over dense features and isotonic calibration.

Part of the lexicon is learned from the labels. To avoid target leakage into the trees, each training text
gets its features from an out-of-fold lexicon. Likewise, the calibration is fitted on out-of-fold margins
so that it does not overestimate the accuracy of the trees.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_isotonic,
    fit_trees,
)
from registry_mart.llm.frames import bounded_sample, map_texts, sanitize_text
from registry_mart.llm.toxicity_features import (
    FEATURES,
    dense_features,
    extract_term_frequencies,
)
from registry_mart.llm.words import chunk_batches
from registry_mart.workspace import checkpoint_to_parquet

NUM_FOLDS = 5
REJECTION_THRESHOLD = 0.3

# A term is a lexicon candidate if at least this fraction of the texts containing it are toxic. Each toxic text
# then votes for its highest-scoring terms, which excludes rare words that appear in toxic texts only by chance.
MIN_TOXIC_FRACTION = 0.75
CANDIDATE_TERMS_PER_TEXT = 3
MIN_CANDIDATE_VOTES = 2


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: list[str]
    trees: BoostedTrees
    calibration: Calibration

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(
                self.trees.margins(dense_features(texts, [self.lexicon])[:, 0])
            )
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that are labelled 0 or 1 in ``labels (doc_id, toxic)``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Labels with a null or no
    matching document are ignored. Identical texts are deduplicated and count as toxic if any of their labels is.
    With no examples the model scores every text 0; with a single class it always predicts that class.
    """
    examples_df = checkpoint_to_parquet(
        _sample_training_examples(docs, labels, max_examples)
    )
    *fold_lexicons, lexicon = _learn_lexicons(examples_df)

    def compute_fold_features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            dense_features(texts, fold_lexicons).ravel(), NUM_FOLDS * len(FEATURES)
        )

    features = F.slice(
        map_texts(compute_fold_features, "array<double>"),
        F.col("fold") * len(FEATURES) + 1,
        len(FEATURES),
    )
    table = (
        examples_df.select("key", "fold", "toxic", features.alias("features"))
        .toArrow()
        .sort_by("key")
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = table["toxic"].to_numpy().astype(float)
    folds = table["fold"].to_numpy()

    margins = np.zeros(len(feature_matrix))
    for is_held_out in (folds == fold for fold in range(NUM_FOLDS)):
        margins[is_held_out] = fit_trees(
            feature_matrix[~is_held_out], targets[~is_held_out]
        ).margins(feature_matrix[is_held_out])
    return ToxicityModel(
        lexicon, fit_trees(feature_matrix, targets), fit_isotonic(margins, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the full ``text`` would be labelled toxic.

    A null text is scored as empty. Identical texts get the same score regardless of their other columns;
    an existing ``toxicity`` column is replaced. Empty input returns an empty result.
    """
    return docs.withColumn("toxicity", map_texts(model.scores, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, rejected_from: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``rejected_from``, unchanged."""
    return docs.filter(map_texts(model.scores, "double") < rejected_from)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels_df = bounded_sample(
        doc_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_examples,
        "doc_id",
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    text_hash = F.xxhash64("text")
    deduplicated_df = texts_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return deduplicated_df.withColumns(
        {"key": text_hash, "fold": F.pmod(text_hash, F.lit(NUM_FOLDS)).cast("int")}
    )


def _learn_lexicons(examples_df: DataFrame) -> list[list[str]]:
    """Return one lexicon of words and stems per held-out fold, followed by the lexicon learned from all folds."""
    term_counts_df = examples_df.filter("toxic").mapInArrow(
        _extract_term_counts, "term string, key bigint, fold int, uses bigint"
    )
    toxic_terms_df = term_counts_df.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("uses", "key", "fold"))).alias("texts")
    )
    partial_freqs_df = examples_df.filter("NOT toxic").mapInArrow(
        _count_document_frequencies, "term string, by_fold array<bigint>"
    )
    fold_totals = [F.sum(F.col("by_fold")[fold]) for fold in range(NUM_FOLDS)]
    clean_freqs_df = partial_freqs_df.groupBy("term").agg(
        sum(fold_totals).alias("clean"),
        F.array(*fold_totals, F.lit(0)).alias("by_fold"),
    )

    held_out_fold = F.col("left_out")
    term_stats_df = (
        toxic_terms_df.filter(F.size("texts") >= MIN_CANDIDATE_VOTES)
        .join(clean_freqs_df, "term", "left")
        .withColumn("left_out", F.explode(F.lit(list(range(NUM_FOLDS + 1)))))
        .withColumn(
            "n_clean", F.zeroifnull(F.col("clean") - F.col("by_fold")[held_out_fold])
        )
        .withColumn(
            "texts", F.filter("texts", lambda text: text["fold"] != held_out_fold)
        )
    )
    n_toxic = F.size("texts")
    n_texts = F.size("texts") + F.col("n_clean")
    log_tf_sum = F.aggregate(
        "texts", F.lit(0.0), lambda acc, text: acc + F.log2(1 + text["uses"])
    )
    candidates_df = term_stats_df.filter(
        n_toxic >= MIN_TOXIC_FRACTION * n_texts
    ).select(
        "left_out",
        "term",
        (log_tf_sum * n_toxic / (n_texts + 1)).alias("strength"),
        F.col("texts.key").alias("keys"),
    )
    rank = F.row_number().over(
        Window.partitionBy("left_out", "key").orderBy(F.desc("strength"), "term")
    )
    ranked_df = candidates_df.withColumn("key", F.explode("keys")).withColumn(
        "rank", rank
    )
    votes_df = (
        ranked_df.filter(F.col("rank") <= CANDIDATE_TERMS_PER_TEXT)
        .groupBy("left_out", "term")
        .count()
    )
    selected_rows = votes_df.filter(F.col("count") >= MIN_CANDIDATE_VOTES).collect()
    return [
        sorted(row.term for row in selected_rows if row.left_out == fold)
        for fold in range(NUM_FOLDS + 1)
    ]


def _extract_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        terms, rows, term_ids, counts = extract_term_frequencies(chunk["text"])
        example_cols = {name: chunk[name].take(rows) for name in ("key", "fold")}
        yield pa.record_batch(
            {"term": terms.take(term_ids), **example_cols, "uses": counts}
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per fold, aggregated within each chunk."""
    for chunk in chunk_batches(batches):
        terms, rows, term_ids, _ = extract_term_frequencies(chunk["text"])
        counts = np.bincount(
            term_ids * NUM_FOLDS + chunk["fold"].to_numpy()[rows],
            minlength=len(terms) * NUM_FOLDS,
        )
        by_fold = pa.FixedSizeListArray.from_arrays(counts, NUM_FOLDS).cast(
            pa.list_(pa.int64())
        )
        yield pa.record_batch({"term": terms, "by_fold": by_fold})
