"""Text quality filters, implemented entirely with built-in Spark functions.

A document fails the base rules if it is too short or too repetitive. In addition, its character-class and
common-word histograms are compared with its language's reference histograms by Jensen-Shannon distance.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.llm.frames import WORD_PATTERN, sanitize_text
from registry_mart.operators.joins import prepare_lookup, join_null_safe
from registry_mart.workspace import checkpoint_to_parquet

# The character histogram has one bin per class below, plus bins for whitespace, other letters and everything else.
CHARACTER_CLASS_PATTERNS = {
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_stops": ".,;:",
    "n_exclamations": "!?",
    "n_symbols": "#*$%&|<>",
}
CHARACTER_BINS = len(CHARACTER_CLASS_PATTERNS) + 3
LETTERS_AND_SPACE_PATTERN = r"[\x20\p{Ll}\p{Lo}\p{M}\x09-\x0D]+"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

POSITION_MASK = 0xFFFFFFFF

# Proportions are quantized to this many steps to bound the aggregation state of the exact median.
SHARE_RESOLUTION = 10_000


@dataclass(frozen=True)
class QualityRules:
    least_words: int = 50
    most_repeated_percent: int = 50
    common_words: int = 16
    # Distance limits for long texts. Shorter texts get an extra allowance for sampling noise.
    most_character_distance: float = 0.21
    most_word_distance: float = 0.23
    # Minimum sample sizes for a comparison: histogram entries, and documents per language passing the base rules.
    least_compared_characters: int = 200
    least_compared_words: int = 50
    least_language_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics and a keep flag from the full text of each row in ``docs (doc_id, text, lang)``.

    A language's reference histograms are the median proportions over all ``trusted`` documents that pass the
    base rules. ``trusted`` defaults to ``docs``, since the median is robust to junk and duplicates.

    Returns one row per input row, including duplicates, with ``doc_id``, ``lang`` and:

    - ``n_words`` and ``word_chars``: the number of words and of code points in those words;
    - ``n_symbols``: the number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``character_distance`` and ``word_distance``: from 0 to 1, or null if a minimum sample size is not met;
    - ``kept``: whether the text passes the base rules and neither distance exceeds its limit.

    A null text is treated as empty and fails. A null ``lang`` is treated as a separate language, word frequency
    ties are broken by code point, and other columns are ignored. Empty input returns an empty result.
    """
    common_words_df = prepare_lookup(
        _find_common_words(docs if trusted is None else trusted, rules.common_words)
    )
    profiles_df = checkpoint_to_parquet(
        _build_document_profiles(docs, common_words_df, rules)
    )
    references_df = _build_reference_histograms(
        (
            profiles_df
            if trusted is None
            else checkpoint_to_parquet(
                _build_document_profiles(trusted, common_words_df, rules)
            )
        ),
        rules,
    )

    n_characters = F.col("n_characters")
    n_words = F.col("n_words")
    distances_df = join_null_safe(
        profiles_df, prepare_lookup(references_df), ["lang"], "left"
    ).withColumns(
        {
            "character_distance": F.when(
                n_characters >= rules.least_compared_characters,
                jensen_shannon_distance("characters", "usual_characters"),
            ),
            "word_distance": F.when(
                n_words >= rules.least_compared_words,
                jensen_shannon_distance("words", "usual_words"),
            ),
        }
    )
    is_character_outlier = _exceeds_distance_limit(
        "character_distance",
        rules.most_character_distance,
        CHARACTER_BINS,
        n_characters,
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance", rules.most_word_distance, rules.common_words + 1, n_words
    )
    passes_filters = ~(F.col("base_failed") | is_character_outlier | is_word_outlier)
    return distances_df.select(
        "doc_id",
        "lang",
        *METRIC_COLUMNS,
        "base_failed",
        "character_distance",
        "word_distance",
        passes_filters.alias("kept"),
    )


def jensen_shannon_distance(left: Column | str, right: Column | str) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(F.abs(_total(terms)))


def _exceeds_distance_limit(
    distance_col: str, limit: float, num_bins: int, sample_size: Column
) -> Column:
    """Check whether a distance exceeds the limit, allowing for the divergence expected from sampling noise."""
    expected_divergence = F.try_divide(
        F.lit((num_bins - 1) / (8 * math.log(2))), sample_size
    )
    return F.coalesce(
        F.col(distance_col) > F.sqrt(limit**2 + expected_divergence), F.lit(False)
    )


def _find_common_words(docs: DataFrame, top_n: int) -> DataFrame:
    """Return each language's ``top_n`` most frequent alphabetic words as a comma-separated string."""
    words_df = docs.select(
        "lang",
        F.explode(F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0)).alias(
            "word"
        ),
    )
    # As a filter, this regex would be pushed down below the aggregation and evaluated once per occurrence.
    word_count = F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.count("*"))
    word_counts_df = (
        words_df.groupBy("lang", "word")
        .agg(word_count.alias("uses"))
        .dropna(subset="uses")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    top_words_df = word_counts_df.withColumn("rank", rank).filter(
        F.col("rank") <= top_n
    )
    return top_words_df.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("word")), ",").alias("common")
    )


def _build_document_profiles(
    docs: DataFrame, common_words_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the metrics and both histograms. Reused expressions get their own columns to avoid recomputation."""
    texts_df = join_null_safe(
        docs.select("doc_id", "lang", sanitize_text().alias("text")),
        common_words_df,
        ["lang"],
        "left",
    )
    tokenized_df = texts_df.withColumns(
        {
            "tokens": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "marks": F.regexp_replace("text", LETTERS_AND_SPACE_PATTERN, ""),
        }
    )
    word_bins = F.transform("tokens", lambda word: F.find_in_set(word, "common"))
    metrics_df = tokenized_df.withColumns(
        {
            "n_characters": F.length("text"),
            "n_words": F.size("tokens").cast("long"),
            "word_chars": F.length(F.concat_ws("", "tokens")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
                "long"
            ),
            "hashed": _hash_trigrams(F.col("tokens")),
            "bins": F.filter(word_bins, lambda bin_index: bin_index > 0),
            **{
                name: F.length(F.regexp_replace("marks", f"[^{char_class}]+", "")).cast(
                    "long"
                )
                for name, char_class in CHARACTER_CLASS_PATTERNS.items()
            },
        }
    )
    metrics_df = metrics_df.withColumn(
        "triples", _find_candidate_duplicate_trigrams(F.col("tokens"), F.col("hashed"))
    )
    metrics_df = metrics_df.withColumn(
        "n_repeat_words", _count_words_in_repeated_trigrams(F.col("triples"))
    )

    n_characters = F.col("n_characters")
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    class_counts = [F.col(name) for name in CHARACTER_CLASS_PATTERNS]
    n_marks = F.length("marks")
    character_counts = [
        n_characters - word_chars,
        word_chars - n_marks,
        *class_counts,
        n_marks - sum(class_counts),
    ]
    word_counts = [
        F.size("bins") - F.size(F.array_remove("bins", i + 1))
        for i in range(rules.common_words)
    ]
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.most_repeated_percent * n_words
    )
    return metrics_df.select(
        "doc_id",
        "lang",
        "n_characters",
        *METRIC_COLUMNS,
        ((n_words < rules.least_words) | is_repetitive).alias("base_failed"),
        _normalize_counts(F.array(*character_counts), n_characters).alias("characters"),
        _normalize_counts(
            F.array(*word_counts, n_words - F.size("bins")), n_words
        ).alias("words"),
    )


def _hash_trigrams(words: Column) -> Column:
    """Return a sorted array of one long per word trigram: its hash in the high bits, its position in the low bits."""

    def pack_trigram(word: Column, position: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(
                    word, F.get(words, position + 1), F.get(words, position + 2)
                ).cast("long"),
                32,
            )
            + position
        )

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
        )
    )


def _find_candidate_duplicate_trigrams(words: Column, trigram_hashes: Column) -> Column:
    """Return the trigrams whose hash repeats, sorted by text. Hashes sort much faster, and most trigrams are unique."""

    def has_duplicate_hash(packed: Column, index: Column) -> Column:
        prev_diff, next_diff = (
            F.shiftright(F.get(trigram_hashes, index + offset).bitwiseXOR(packed), 32)
            for offset in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, position + 1, 3)).alias("words"),
            position.alias("place"),
        )

    return F.sort_array(
        F.transform(F.filter(trigram_hashes, has_duplicate_hash), unpack_trigram)
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(trigrams, index + offset)["words"] for offset in (-1, 1)
        )
        return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

    positions = F.transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: F.sequence(trigram["place"], trigram["place"] + 2),
    )
    return F.size(F.array_distinct(F.flatten(positions))).cast("long")


def _build_reference_histograms(
    profiles_df: DataFrame, rules: QualityRules
) -> DataFrame:
    histogram_sizes = {"characters": CHARACTER_BINS, "words": rules.common_words + 1}
    medians = (
        F.array(
            *(F.median(F.rint(F.col(name)[i] * SHARE_RESOLUTION)) for i in range(size))
        ).alias(name)
        for name, size in histogram_sizes.items()
    )
    language_stats_df = (
        profiles_df.filter(~F.col("base_failed"))
        .groupBy("lang")
        .agg(F.count("*").alias("documents"), *medians)
    )
    return language_stats_df.filter(
        F.col("documents") >= rules.least_language_documents
    ).select(
        "lang",
        *(
            _normalize_counts(F.col(name), _total(F.col(name))).alias(f"usual_{name}")
            for name in histogram_sizes
        ),
    )


def _normalize_counts(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda count: F.try_divide(count, total))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
