"""Vectorised tokenisation and n-gram extraction for batches of texts within a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at a time. A fixed per-row overhead also caps the rows per slice.
SLICE_BYTES = 2 << 20
ROW_BYTES = 512


class Words(NamedTuple):
    """Tokenised texts, encoded as indices into ``vocabulary``. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace, dropping empty tokens."""
        vocabulary, codes, offsets = cls.from_lists(pc.ascii_split_whitespace(texts))
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        return cls(
            vocabulary, codes[is_nonempty], sizes_to_offsets(is_nonempty)[offsets]
        )

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> "Words":
        """Dictionary-encode texts that are already tokenised."""
        encoded = token_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(token_lists.value_lengths().to_numpy()),
        )

    def distinct(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(word_values[self.codes], self.bounds)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return all n-grams of ``width`` words as one code array per position, plus each text's offsets into them.

        With ``keep_short``, a shorter non-empty text yields one n-gram, padded with an out-of-vocabulary code.
        """
        word_counts = np.diff(self.bounds)
        ngram_counts = np.maximum(
            word_counts - width + 1, (word_counts > 0) & keep_short
        )
        padded = np.insert(
            self.codes, np.repeat(self.bounds[1:], width - 1), len(self.vocabulary)
        )
        starts = expand_ranges(
            self.bounds[:-1] + np.arange(len(word_counts)) * (width - 1), ngram_counts
        )
        return [
            padded[starts + position] for position in range(width)
        ], sizes_to_offsets(ngram_counts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.promote_types(values.dtype, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def factorize_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each tuple of non-negative codes as an integer key. Keys are equal if and only if the tuples are."""
    keys = np.zeros(len(columns[0]), np.int64)
    key_limit = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if key_limit * base >= 1 << 63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_limit = len(unique_keys)
        keys = keys * base + column
        key_limit = key_limit * base
    return keys


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_BYTES`` each. A text never spans two slices."""
    byte_offsets = sizes_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )[:-1]
    split_points = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF, one slice at a time. Nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return process_batch(F.coalesce(text, F.lit("")))


def as_struct(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()
