"""Encode each text in one pass for both language models: subword ids, and unigram statistics for frequent words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.frames import map_texts, share, expand_struct
from registry_mart.llm.subwords import Subwords
from registry_mart.llm.unigram import END_TOKEN, UnigramModel
from registry_mart.llm.words import Words, lengths_to_offsets, build_struct_array
from registry_mart.workspace import checkpoint_to_parquet

# The hash table of frequent words is rebuilt for every chunk, so use large chunks to amortize the cost.
CHUNK_BYTES = 4 << 20

# `gain` is the log10 score of a text's frequent words relative to as many unknown words. `tail` holds its other words.
ENCODED_SCHEMA = "struct<ids: binary, baseline: struct<n_tokens: bigint, n_known: bigint, gain: double, tail: string>>"


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` with packed subword ids (``spellings``) and ``gains``, both followed by the end token's."""

    subwords: Subwords
    words: pa.Array
    spellings: pa.Array
    gains: np.ndarray

    @classmethod
    def of(cls, subwords: Subwords, unigram: UnigramModel) -> "Lexicon":
        is_end = pc.field("token") == END_TOKEN
        word_counts = unigram.head.filter(~is_end).sort_by([("count", "descending")])
        end_counts = unigram.head.filter(is_end)
        counts = np.append(
            word_counts["count"].to_numpy(), end_counts["count"].to_numpy().sum()
        )
        tokens = word_counts["token"].combine_chunks().cast(pa.string())
        packed_ids = pa.concat_arrays(
            [subwords.spell(tokens), pa.array([subwords.pack(subwords.end).tobytes()])]
        )
        return cls(
            subwords, tokens, packed_ids, np.log10(1 + counts / unigram.smoothing)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        tokenized = Words.split(pc.ascii_lower(texts))
        words = tokenized.strings()
        vocab_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        rare_positions = np.flatnonzero(vocab_indices < 0)
        rare_words = words.take(rare_positions)
        vocab_indices[rare_positions] = len(self.spellings) + np.arange(
            len(rare_positions)
        )
        vocab_indices = np.insert(vocab_indices, tokenized.bounds[1:], len(self.words))
        offsets = lengths_to_offsets(tokenized.counts + 1)

        packed_ids = pa.concat_arrays(
            [self.spellings, self.subwords.spell(rare_words)]
        ).take(vocab_indices)
        gains = np.append(self.gains, 0).take(vocab_indices, mode="clip")
        rare_offsets = np.searchsorted(rare_positions, tokenized.bounds)
        baseline = build_struct_array(
            n_tokens=tokenized.counts + 1,
            n_known=tokenized.counts - np.diff(rare_offsets) + (self.gains[-1] > 0),
            gain=np.add.reduceat(gains, offsets[:-1]),
            tail=_join_pieces(rare_words, rare_offsets, " "),
        )
        return build_struct_array(
            ids=_join_pieces(packed_ids, offsets, b""), baseline=baseline
        )


def encode_texts(
    docs_df: DataFrame, subwords: Subwords, unigram: UnigramModel
) -> DataFrame:
    """Replace ``text`` with its packed subword ``ids`` and partial unigram ``baseline``, and checkpoint the result.

    The ids cover the full ASCII-lowercased text plus the end token. A null text is treated as empty. Each row is
    encoded independently. Other columns are preserved, but existing ``ids`` or ``baseline`` columns are overwritten.
    """
    lexicon_bc = share(docs_df.sparkSession, Lexicon.of(subwords, unigram))
    encoded_df = expand_struct(
        docs_df,
        map_texts(
            lambda texts: lexicon_bc.value.encode(texts),
            ENCODED_SCHEMA,
            chunk_bytes=CHUNK_BYTES,
        ),
    )
    baseline_with_row_id = F.struct(
        F.monotonically_increasing_id().alias("row"), "baseline.*"
    )
    return checkpoint_to_parquet(
        encoded_df.withColumn("baseline", baseline_with_row_id).drop("text")
    )


def _join_pieces(
    pieces: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), pieces), separator
    )
