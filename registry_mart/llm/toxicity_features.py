"""Dense features for toxicity classification, computed from the text alone."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registry_mart.llm.words import Words, byte_class, lengths_to_parent_indices

# Common English insults. Non-English and newer terms are learned from labels.
INSULTS = (
    "asshole bastard bitch clown creep cretin disgusting dumb dumbass fool fuck fucking idiot idiotic idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly vermin worthless"
).split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()

# Leetspeak characters substituted for letters to evade filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

WORD_BYTES = byte_class(rb"[0-9a-z@$*\x80-\xff]")
STEM_LENGTHS = (4, 5, 6)
PROXIMITY_WINDOW_WORDS = 5
PASSAGE_WORDS = 100

FEATURES = (
    "lexicon_density",
    "lexicon_hits",
    "most_hits_in_a_passage",
    "insult_density",
    "learned_word_density",
    "learned_stem_density",
    "second_person_density",
    "hits_near_second_person",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)
BYTE_RATE_CLASSES = {
    "capital_rate": byte_class(rb"[A-Z]"),
    "exclamation_rate": byte_class(rb"[!?]"),
    "punctuation_rate": byte_class(rb"[!-/:-@\[-`{-~]"),
}


@dataclass(frozen=True)
class Reading:
    """Dictionary-encoded texts. ``tokens`` indexes the vocabulary arrays, which have one entry per distinct spelling."""

    counts: np.ndarray
    tokens: np.ndarray
    words: pa.Array
    stems: list[pa.Array]
    obfuscated: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        """Tokenize, lowercase, trim surrounding symbols and decode leetspeak. A stem is a word prefix plus a hyphen."""
        tokenized = Words.split(pc.utf8_lower(texts), WORD_BYTES)
        encoded = tokenized.strings().dictionary_encode()
        words = pc.utf8_trim(encoded.dictionary, "@$*¡¿«»‘’“”„–—…\u00a0")
        obfuscated = pc.match_substring_regex(words, "[a-z][0-9@$*]+[a-z]")
        for leet_char, letter in LEET_SUBSTITUTIONS.items():
            words = pc.replace_substring(words, leet_char, letter)
        stems = [
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "", "-")
            for n in STEM_LENGTHS
        ]
        return cls(
            tokenized.counts, encoded.indices.to_numpy(), words, stems, obfuscated
        )

    def places(self, vocab_mask: pa.Array) -> np.ndarray:
        """Return the positions of the tokens whose vocabulary entry is true in ``vocab_mask``."""
        return np.flatnonzero(vocab_mask.to_numpy(zero_copy_only=False)[self.tokens])


def extract_term_frequencies(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of words and stems, then sparse term counts as text indices, term IDs and frequencies."""
    tokenized = Reading.of(texts)
    terms = pa.concat_arrays([tokenized.words, *tokenized.stems]).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)[
        :, tokenized.tokens
    ]
    packed_keys, frequencies = np.unique(
        (lengths_to_parent_indices(tokenized.counts) << 32) + term_ids,
        return_counts=True,
    )
    return terms.dictionary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, frequencies


def dense_features(texts: pa.Array, lexicons: list[list[str]]) -> np.ndarray:
    """Compute :data:`FEATURES` for each text and learned lexicon, as an array of shape (texts, lexicons, features)."""
    tokenized = Reading.of(texts)
    raw_words = Words.split(texts)
    text_indices = lengths_to_parent_indices(tokenized.counts)
    n_words = np.maximum(tokenized.counts, 1)

    def find_matches(terms: list[str], *forms: pa.Array) -> np.ndarray:
        return tokenized.places(
            reduce(
                pc.or_, (pc.is_in(form, pa.array(terms, pa.string())) for form in forms)
            )
        )

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts))

    def count_in_window(
        anchors: np.ndarray, targets: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        """Count the ``targets`` in the window around each anchor, without crossing text boundaries."""
        anchor_keys, target_keys = (
            (text_indices[positions] << 32) + positions
            for positions in (anchors, targets)
        )
        return np.searchsorted(
            target_keys, anchor_keys + after, "right"
        ) - np.searchsorted(target_keys, anchor_keys - before)

    insult_hits = find_matches(INSULTS, tokenized.words)
    pronoun_hits = find_matches(SECOND_PERSON, tokenized.words)
    features = {
        "insult_density": count_per_text(insult_hits) / n_words,
        "second_person_density": count_per_text(pronoun_hits) / n_words,
        "obfuscation_rate": count_per_text(tokenized.places(tokenized.obfuscated))
        / n_words,
    }
    for name, byte_mask in BYTE_RATE_CLASSES.items():
        cumulative_matches = np.searchsorted(
            np.flatnonzero(byte_mask.take(raw_words.data)), raw_words.text_starts
        )
        features[name] = np.diff(cumulative_matches) / np.diff(raw_words.text_starts)

    feature_matrices = []
    for lexicon in lexicons:
        word_hits = find_matches(lexicon, tokenized.words)
        stem_hits = find_matches(lexicon, *tokenized.stems)
        hits = np.unique(np.concatenate([insult_hits, word_hits, stem_hits]))
        max_passage_hits = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_passage_hits,
            text_indices[hits],
            count_in_window(hits, hits, 0, PASSAGE_WORDS - 1),
        )
        features |= {
            "lexicon_density": count_per_text(hits) / n_words,
            "lexicon_hits": count_per_text(hits),
            "most_hits_in_a_passage": max_passage_hits,
            "learned_word_density": count_per_text(word_hits) / n_words,
            "learned_stem_density": count_per_text(stem_hits) / n_words,
            "hits_near_second_person": count_per_text(
                hits[
                    count_in_window(
                        hits,
                        pronoun_hits,
                        PROXIMITY_WINDOW_WORDS,
                        PROXIMITY_WINDOW_WORDS,
                    )
                    > 0
                ]
            ),
        }
        feature_matrices.append(np.column_stack([features[name] for name in FEATURES]))
    return np.stack(feature_matrices, axis=1)
