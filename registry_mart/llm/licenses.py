"""Detect license text in documents.

Templates with optional groups and wildcards are compiled into a single word-level automaton. A span of
text matches only if it contains all of a template's required words, in order and with no extra words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from registry_mart.llm.frames import map_texts, expand_struct
from registry_mart.llm.license_templates import TEMPLATES, LicenseTemplate
from registry_mart.llm.words import (
    Words,
    byte_class,
    build_list_array,
    lengths_to_parent_indices,
    ranges,
    build_struct_array,
)

WORD_BYTE_PATTERN = rb"[0-9a-z\x80-\xff]"
WORD_BYTES = byte_class(WORD_BYTE_PATTERN)
MARKUP_PATTERN = re.compile(
    rb"<\w+:(?P<most>[1-9]\d*)>|(?P<mark>[][()|<>])|(?P<word>%s+)" % WORD_BYTE_PATTERN
)
CLOSING_BRACKETS = {b"(": b")", b"[": b"]"}

# State 0 is the start state. Symbol 0 labels wildcard edges, and symbol 1 is any out-of-vocabulary word.
START, ANY_WORD, OTHER_WORD = 0, 0, 1

RESULT_SCHEMA = """struct<
    n_words: bigint,
    licensed_words: bigint,
    licenses: array<struct<label: string, kind: string, word: bigint, words: bigint, start: bigint, end: bigint>>
>"""


@dataclass(frozen=True)
class Automaton:
    """A word-level NFA. Edge ``e`` leads to ``targets[e]``; the sorted ``keys`` encode its source state and symbol."""

    vocabulary: list[str]
    keys: np.ndarray
    targets: np.ndarray
    accepted_template: np.ndarray

    def symbols(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, pa.array(self.vocabulary, pa.string()))
            .fill_null(-1)
            .to_numpy()
            + OTHER_WORD
            + 1
        )

    def run(self, symbols: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Return a ``(template, start word, end word)`` row per match. All active runs advance in lockstep."""
        is_start_symbol = np.zeros(len(self.vocabulary) + 2, bool)
        is_start_symbol[self.keys[self.keys < _edge_key(START + 1, 0)]] = True
        starts = np.flatnonzero(is_start_symbol[symbols])
        states = np.full(len(starts), START)
        length = 0
        matches = [np.empty((0, 3), np.int64)]
        while len(starts):
            lookup_keys = np.concatenate(
                [
                    _edge_key(states, symbols[starts + length]),
                    _edge_key(states, ANY_WORD),
                ]
            )
            low, high = (
                np.searchsorted(self.keys, lookup_keys, side)
                for side in ("left", "right")
            )
            run_keys = np.repeat(np.tile(starts, 2), high - low) * len(
                self.accepted_template
            )
            run_keys = np.unique(run_keys + self.targets[ranges(low, high - low)])
            starts, states = np.divmod(run_keys, len(self.accepted_template))
            length += 1
            template_ids = self.accepted_template[states]
            matches.append(
                np.column_stack([template_ids, starts, starts + length])[
                    template_ids >= 0
                ]
            )
            is_active = starts + length < text_ends[starts]
            starts = starts[is_active]
            states = states[is_active]
        return np.concatenate(matches)


def compile_templates(templates: Sequence[LicenseTemplate]) -> Automaton:
    """Compile templates into an NFA with one state per markup word and an edge from each possible predecessor."""
    symbols: dict[bytes, int] = {}
    edges: list[tuple[int, int]] = []
    accepted_template = [-1]

    def add_state(predecessors: set[int], symbol: int) -> set[int]:
        edges.extend(
            (_edge_key(state, symbol), len(accepted_template)) for state in predecessors
        )
        accepted_template.append(-1)
        return {len(accepted_template) - 1}

    for template_id, template in enumerate(templates):
        states, group_stack = {START}, []
        for token in MARKUP_PATTERN.finditer(template.markup.encode().lower()):
            delimiter = token["mark"]
            if token["word"]:
                states = add_state(
                    states,
                    symbols.setdefault(token["word"], len(symbols) + OTHER_WORD + 1),
                )
            elif token["most"] and START not in states:
                wildcard_states = [
                    states := add_state(states, ANY_WORD)
                    for _ in range(int(token["most"]))
                ]
                states = set().union(*wildcard_states)
            elif delimiter in CLOSING_BRACKETS:
                group_stack.append(
                    (
                        CLOSING_BRACKETS[delimiter],
                        states,
                        set(states) if delimiter == b"[" else set(),
                    )
                )
            elif group_stack and delimiter == b"|":
                _, entry_states, exit_states = group_stack[-1]
                exit_states |= states
                states = entry_states
            elif group_stack and delimiter == group_stack[-1][0]:
                states = states | group_stack.pop()[2]
            else:
                raise ValueError(
                    f"Misplaced {token[0].decode()} in the template for {template.label}"
                )
        if group_stack or START in states:
            raise ValueError(
                f"The template for {template.label} leaves a region open or has no mandatory word"
            )
        for state in states:
            accepted_template[state] = template_id
    keys, targets = np.array(sorted(edges), np.int64).reshape(-1, 2).T.copy()
    return Automaton(
        [word.decode() for word in symbols], keys, targets, np.array(accepted_template)
    )


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each ``text`` in full and add ``licenses``, ``n_words`` and ``licensed_words`` (words covered by a match).

    A word is a sequence of digits, ASCII letters (case-insensitive) and non-ASCII characters. Each match has its
    template's ``label`` and ``kind``, a zero-based ``word`` index, a length in ``words``, and ``start`` and
    exclusive ``end`` offsets in code points. Matches nested in another match of the same template are dropped.
    Matches are sorted by position, then by template. Null or empty text has no matches. Rows are scanned
    independently, regardless of other columns; existing columns with the output names are overwritten.
    Duplicate rows get the same matches. Empty input returns an empty DataFrame.
    """
    automaton = compile_templates(templates)
    labels = pa.array([template.label for template in templates], pa.string())
    kinds = pa.array([template.kind for template in templates], pa.string())

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts), WORD_BYTES)
        row_indices = lengths_to_parent_indices(words.counts)
        template_ids, starts, ends = _drop_nested_matches(
            automaton.run(
                automaton.symbols(words.strings()), words.bounds[row_indices + 1]
            )
        ).T
        matches = build_list_array(
            row_indices[starts],
            len(texts),
            label=labels.take(template_ids),
            kind=kinds.take(template_ids),
            word=starts - words.bounds[row_indices[starts]],
            words=ends - starts,
            start=words.code_points(words.starts[starts]),
            end=words.code_points(words.ends[ends - 1]),
        )
        matched_word_counts = np.bincount(
            row_indices[np.unique(ranges(starts, ends - starts))], minlength=len(texts)
        )
        return build_struct_array(
            n_words=words.counts, licensed_words=matched_word_counts, licenses=matches
        )

    return expand_struct(docs, map_texts(scan_batch, RESULT_SCHEMA))


def _edge_key(state: np.ndarray | int, symbol: np.ndarray | int) -> np.ndarray | int:
    return (state << 32) + symbol


def _drop_nested_matches(matches: np.ndarray) -> np.ndarray:
    """Drop matches nested in another match of the same template and sort the rest by position."""
    matches = matches[np.lexsort((-matches[:, 2], matches[:, 1], matches[:, 0]))]
    running_max_end = np.maximum.accumulate((matches[:, 0] << 32) + matches[:, 2])
    matches = matches[np.diff(running_max_end, prepend=-1) > 0]
    return matches[np.lexsort((matches[:, 0], matches[:, 1]))]
