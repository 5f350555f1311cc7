"""Splitting a chunk of texts into words inside a task, with array operations instead of a loop over words."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX64_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def byte_class(pattern: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether a regular expression matches it."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def chunk_texts(
    texts: pa.Array, most_bytes: int = CHUNK_BYTES, most_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Consecutive slices within both bounds. A text is never cut: one beyond the bound is a slice of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            np.searchsorted(offsets, offsets[start] + most_bytes, "right") - 1 - start
        )
        rows = int(np.clip(fitting, 1, most_rows))
        yield texts.slice(start, rows)
        start += rows


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, cut where :func:`chunks` cuts their ``text``."""
    for batch in batches:
        for texts in chunk_texts(batch["text"]):
            yield batch.slice(0, len(texts))
            batch = batch.slice(len(texts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + length)`` for every start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """One list of structs for each of ``n_rows``, from findings in ascending order of their ``rows``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, build_struct_array(**fields))


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit numbers whose outputs pass for independent."""
    values = (values ^ (values >> 30)) * np.uint64(SPLITMIX64_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(SPLITMIX64_MULTIPLIERS[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: np.ndarray = NOT_SPACE) -> "Words":
        """The longest runs of bytes in ``alphabet``, which must leave out the line feed."""
        _, offsets, data = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        ).buffers()
        text_starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = np.frombuffer(data, np.uint8, text_starts[-1])
        inside = np.frombuffer(data.tobytes().translate(alphabet.tobytes()), bool)
        starts, ends = (
            np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        edges = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word, from the prefix sums over all bytes."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(
            _powers(GOLDEN_RATIO_64, len(self.data)) * (self.data + np.uint16(1)),
            out=sums[1:],
        )
        undo_position = _powers(pow(GOLDEN_RATIO_64, -1, 2**64), len(self.data))[
            self.starts
        ]
        return mix_hash64((sums[self.ends] - sums[self.starts]) * undo_position)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.text_starts, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Byte positions as the number of code points that come before them in their text."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        first = self.text_starts[self.text_at(positions)]
        return (
            positions
            - first
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, first)
            )
        )


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """A hash of each run of ``lengths`` words from ``starts``."""
    grams = np.zeros(len(starts), np.uint64)
    for step in range(np.max(lengths, initial=0) if len(starts) else 0):
        longer = grams * np.uint64(GOLDEN_RATIO_64) + word_hashes.take(
            starts + step, mode="clip"
        )
        grams = np.where(step < lengths, longer, grams)
    return mix_hash64(grams)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
