"""Tokenize words into subword ids using a published byte-level BPE vocabulary."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# BPE runs on each word separately, including its leading space. Merging is quadratic, so long words are chunked.
PRETOKENIZE_PATTERN = " ?[^ ]{1,64}"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the subword-to-id mapping from a tiktoken rank file, by default the multilingual one in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANKS_FILE}"
        )
    ranks_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_path.read_bytes().splitlines())
    }


@dataclass(frozen=True)
class Subwords:
    """A BPE vocabulary with an additional end-of-text token id."""

    encoding: tiktoken.Encoding
    opens_word: np.ndarray
    alphabetical: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Subwords":
        ranks = read_ranks(path)
        tokens = [*sorted(ranks, key=ranks.get), b""]
        return cls(
            tiktoken.Encoding(
                "subwords",
                pat_str=PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            ),
            np.array([token.startswith(b" ") for token in tokens]),
            np.array(sorted(range(len(tokens)), key=tokens.__getitem__)),
        )

    @property
    def end(self) -> int:
        return len(self.opens_word) - 1

    def pack(self, ids: np.ndarray | int) -> np.ndarray:
        return np.asarray(ids).astype(np.min_scalar_type(self.end))

    def spell(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as bytes. All words are encoded in a single tokenizer call."""
        prefixed_words = pc.binary_join_element_wise("", words, " ")
        joined_text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], prefixed_words), ""
        )[0].as_py()
        ids = self.pack(
            self.encoding.encode_to_numpy(joined_text, disallowed_special=())
        )
        offsets = (
            np.append(np.flatnonzero(self.opens_word[ids]), len(ids)) * ids.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def unpack_token_ids(encoded: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the encoded texts and the token count of each text."""
    ids = np.frombuffer(b"".join(encoded.to_pylist()), np.min_scalar_type(eos_id))
    return ids, pc.binary_length(encoded).to_numpy() // ids.itemsize
