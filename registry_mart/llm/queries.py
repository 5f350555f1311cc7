"""Report queries that apply each corpus operator to a full table and return one row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.llm.decontamination import find_leaks
from registry_mart.llm.encoding import encode_texts
from registry_mart.llm.language_model import score_encoded, train_language_model
from registry_mart.llm.licenses import find_licenses
from registry_mart.llm.main_text import extract_main_text
from registry_mart.llm.mixing import assign_cyclic_weights, plan_mix
from registry_mart.llm.near_duplicates import cluster_near_duplicates
from registry_mart.llm.quality import METRIC_COLUMNS, evaluate_quality
from registry_mart.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    generate_labelled_samples,
    train_secret_model,
)
from registry_mart.llm.subwords import Subwords
from registry_mart.llm.tables import read_benchmark, read_repartitioned, read_table
from registry_mart.llm.toxicity import (
    REJECTION_THRESHOLD,
    score_toxicity,
    train_toxicity,
)
from registry_mart.llm.unigram import fit_unigram, score_unigram


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans in each document, with counts and a checksum of the regex-matched spans."""
    model = train_secret_model(
        generate_labelled_samples(read_table(spark, data_dir, "documents"))
    )
    secrets_df = find_secrets(read_repartitioned(spark, data_dir, "documents"), model)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, keep flag and distances from its language's reference histograms."""
    quality_df = evaluate_quality(read_repartitioned(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, mention positions and the fraction of its words that are license text."""
    licenses_df = find_licenses(read_repartitioned(spark, data_dir, "documents"))
    mentions = F.filter("licenses", lambda match: match["kind"] == "mention")

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return licenses_df.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["word"]).alias("first_word"),
        F.array_max(mentions["word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        (F.col("licensed_words") / F.greatest("n_words", F.lit(1))).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, holding out the labels of 25% of documents from training."""
    is_held_out = _doc_id_bucket(4) == 2
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)
    score = F.col("toxicity")
    return score_toxicity(
        read_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= REJECTION_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages_df = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = F.col("size") * F.col("copies")
    plan_df = plan_mix(docs, assign_cyclic_weights(docs))
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether it is the one to keep."""
    return cluster_near_duplicates(read_repartitioned(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under the unigram and attention models, with a 10% holdout."""
    is_held_out = _doc_id_bucket(10) == 0
    subwords = Subwords.load()
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    unigram = fit_unigram(docs.filter(~is_held_out))
    encoded_df = encode_texts(docs, subwords, unigram)
    model = train_language_model(encoded_df.filter(~is_held_out), subwords)
    scored_df = score_unigram(score_encoded(encoded_df, model), unigram)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark items and maximum overlap with any of them."""
    leaks_df = find_leaks(
        read_repartitioned(spark, data_dir, "documents"),
        read_benchmark(spark, data_dir),
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.zeroifnull(F.array_max("leaks.question_overlap")).alias("overlap"),
    )


def _doc_id_bucket(num_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets
