"""Detect and redact credentials in text.

Three regexes match well-known secret formats. Any other long token is scored by two character-level Markov
models, one for random strings and one for ordinary identifiers, and is flagged as a secret if it is much
more likely under the first.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.frames import bounded_sample, map_texts, sanitize_text
from registry_mart.llm.words import (
    Words,
    build_list_array,
    lengths_to_parent_indices,
    ranges,
)

# Maps each secret kind to its regex and the minimum length of the regex's last capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Tokens are runs of these characters. Symbol ids start at 1; 0 is the padding before a token.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
SYMBOL_TO_CLASS = lengths_to_parent_indices([1, *map(len, CHARACTER_CLASSES)])

# Interpolation weight of the character-class model, which keeps unseen words from being classified as random.
CLASS_SHARE = 0.3


@dataclass(frozen=True)
class SecretModel:
    """``log_ratios[a, b, c]`` is the log-likelihood ratio (random vs. ordinary) of ``c`` following ``a, b``, in nats."""

    log_ratios: np.ndarray
    least_length: int
    least_log_ratio: float

    def weigh(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio of each token in ``data``."""
        symbols = BYTE_TO_SYMBOL[data[ranges(starts, lengths)]]
        positions = ranges(0, lengths)
        context = (
            np.where(positions >= lag, np.roll(symbols, lag), 0) for lag in (2, 1)
        )
        return np.bincount(
            lengths_to_parent_indices(lengths),
            self.log_ratios[*context, symbols],
            len(starts),
        )


def train_secret_model(
    samples: DataFrame, min_length: int = 16, min_log_ratio: float = 10.0
) -> SecretModel:
    """Fit both second-order Markov models on all labelled ``samples (token, is_random)``.

    Samples containing a null are ignored, and duplicates are counted each time. With no samples the two
    models are identical, so only the regexes detect anything.
    """
    runs = F.explode(
        F.regexp_extract_all("token", F.lit(f"[{re.escape(ALPHABET)}]+"), 0)
    )
    runs_df = samples.dropna(subset="is_random").select(
        F.col("is_random").cast("boolean"), runs.alias("run")
    )
    trigrams = F.regexp_extract_all(F.concat(F.lit("  "), "run"), F.lit("(?=(...))"), 1)
    trigram_counts_df = (
        runs_df.select("is_random", F.explode(trigrams).alias("triple"))
        .groupBy("is_random", "triple")
        .count()
    )

    table = trigram_counts_df.toArrow()
    symbols = BYTE_TO_SYMBOL[
        np.frombuffer("".join(table["triple"].to_pylist()).encode(), np.uint8)
    ].reshape(-1, 3)
    counts = np.zeros((2, *[len(SYMBOL_TO_CLASS)] * 3))
    counts[table["is_random"].to_numpy().astype(int), *symbols.T] = table[
        "count"
    ].to_numpy()
    ordinary_probs, random_probs = map(_estimate_transition_probabilities, counts)
    return SecretModel(
        np.log(random_probs / ordinary_probs).astype(np.float32),
        min_length,
        min_log_ratio,
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 500, max_samples: int = 20_000
) -> DataFrame:
    """Generate synthetic training samples ``(token, is_random)`` for an unlabelled corpus.

    Phrases from up to ``max_documents`` documents are formatted as identifiers, paths and numbered names, and
    each phrase's hash is encoded in common key alphabets. Each label gets at most ``max_samples`` samples.
    """
    phrase_pattern = r"(?<!\S)[A-Za-z][a-z]{0,30}(?: [a-z]{1,30}){2}(?![^\s.,])"
    texts_df = bounded_sample(
        docs.select("doc_id", sanitize_text().alias("text")),
        max_documents,
        "doc_id",
        "text",
    )
    phrases_df = texts_df.select(
        F.explode(F.regexp_extract_all("text", F.lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    ).distinct()
    phrases_df = phrases_df.orderBy(F.xxhash64("phrase"), "phrase").limit(max_samples)

    def pick_sample(variants: list[Column], is_random: bool) -> Column:
        token = F.elt(
            (F.pmod(F.crc32("phrase"), F.lit(len(variants))) + 1).cast("int"), *variants
        )
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    words = F.lower("phrase")
    return phrases_df.select(
        F.inline(
            F.array(
                pick_sample(_generate_identifiers(words), False),
                pick_sample(_generate_random_strings(words), True),
            )
        )
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secrets``, the ``(kind, start, end)`` spans in the full ``text``, sorted by start, then :data:`SECRET_KINDS`.

    Offsets are zero-based code points, and the end is exclusive. A regex span covers the entire match, and
    spans from different regexes may overlap. The model adds a ``random`` span for each flagged token that is
    not contained in a regex span. A null or empty text has no spans. Each row is scanned independently,
    regardless of its other columns; an existing ``secrets`` column is replaced.
    Duplicate rows get the same spans. Empty input returns an empty result.
    """

    def extract_spans(texts: pa.Array) -> pa.Array:
        tokens, (starts, kinds, ends) = _scan(texts, model)
        offsets = {"start": tokens.code_points(starts), "end": tokens.code_points(ends)}
        return build_list_array(
            tokens.text_at(starts),
            len(texts),
            kind=pa.array(SECRET_KINDS).take(kinds),
            **offsets,
        )

    return docs.withColumn(
        "secrets",
        map_texts(
            extract_spans, "array<struct<kind: string, start: bigint, end: bigint>>"
        ),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret with ``marker``, merging overlapping spans. Keeps all rows; other texts are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        tokens, (starts, _, ends) = _scan(texts, model)
        rows = tokens.text_at(starts)
        redacted_texts = [None] * len(texts)
        for row in np.unique(rows):
            segments, cursor = [], tokens.text_starts[row]
            for start, end in zip(starts[rows == row], ends[rows == row]):
                if start >= cursor:
                    segments.append(tokens.data[cursor:start])
                cursor = max(cursor, end)
            redacted_texts[row] = marker.encode().join(
                [*segments, tokens.data[cursor : tokens.text_starts[row + 1] - 1]]
            )
        return pa.array(redacted_texts, pa.string())

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact_batch, "string"), "text")
    )


def _scan(texts: pa.Array, model: SecretModel) -> tuple[Words, np.ndarray]:
    """Return the tokens and a 3 x N array of span starts, kinds and ends, with byte offsets into ``tokens.data``."""
    tokens = Words.split(texts, BYTE_TO_SYMBOL > 0)
    spans = []
    for kind, (pattern, min_length) in enumerate(SECRET_PATTERNS.values()):
        regex = re.compile(pattern.encode())
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = regex.finditer(tokens.data, *tokens.text_starts[row : row + 2])
            spans += [
                (match.start(), kind, match.end())
                for match in matches
                if match.end() - match.start(1) >= min_length
            ]
    regex_spans = np.array(sorted(spans), np.int64).reshape(-1, 3)

    is_long_enough = tokens.ends - tokens.starts >= model.least_length
    starts = tokens.starts[is_long_enough]
    ends = tokens.ends[is_long_enough]
    covered_until = np.maximum.accumulate(np.append(0, regex_spans[:, 2]))[
        np.searchsorted(regex_spans[:, 0], starts, "right")
    ]
    is_flagged = (
        model.weigh(tokens.data, starts, ends - starts) >= model.least_log_ratio
    ) & (ends > covered_until)
    spans += [
        (start, len(SECRET_PATTERNS), end)
        for start, end in zip(starts[is_flagged], ends[is_flagged])
    ]
    return tokens, np.array(sorted(spans), np.int64).reshape(-1, 3).T


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smooth trigram counts towards bigram estimates, and bigram counts towards character-class estimates."""
    class_one_hot = np.eye(SYMBOL_TO_CLASS[-1] + 1)[SYMBOL_TO_CLASS]
    class_trigrams = (
        np.einsum(
            "abc,ai,bj,ck->ijk",
            counts,
            class_one_hot,
            class_one_hot,
            class_one_hot,
            optimize=True,
        )
        + 1
    )
    class_trigrams = (
        class_trigrams
        / class_trigrams.sum(axis=-1, keepdims=True)
        / class_one_hot.sum(axis=0)
    )
    class_probs = smoothed = class_trigrams[np.ix_(*[SYMBOL_TO_CLASS] * 3)]
    for ngram_counts in (counts.sum(axis=0), counts):
        smoothed = (ngram_counts + len(ALPHABET) * smoothed) / (
            ngram_counts.sum(axis=-1, keepdims=True) + len(ALPHABET)
        )
    return CLASS_SHARE * class_probs + (1 - CLASS_SHARE) * smoothed


def _generate_identifiers(words: Column) -> list[Column]:
    digits = F.pmod(F.xxhash64(words), F.lit(10**16)).cast("string")
    numbered = F.concat_ws(" ", words, F.right(digits, F.length(words) % 4 + 1))
    styles = [
        (words, ""),
        (words, "_"),
        (numbered, "_"),
        (numbered, "-"),
        (numbered, "/"),
        (F.initcap(words), ""),
        (F.initcap(numbered), ""),
        (F.upper(words), ""),
        (F.upper(words), "_"),
    ]
    return [
        digits,
        *(
            F.replace(variant, F.lit(" "), F.lit(separator))
            for variant, separator in styles
        ),
    ]


def _generate_random_strings(seed: Column) -> list[Column]:
    hexadecimal = F.md5(seed)
    base64 = F.substring(F.base64(F.unhex(F.sha2(seed, 256))), 1, 32)
    base62 = F.translate(base64, "+/", "")
    case_variants = (
        convert_case(encoded)
        for encoded in (hexadecimal, base62)
        for convert_case in (F.lower, F.upper)
    )
    return [base64, F.translate(base64, "+/", "-_"), base62, *case_variants]
