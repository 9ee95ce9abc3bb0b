"""b-bit MinHash sketches of word shingles (Li and König, 2010) and similarity matching within a cell."""

import math
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.kernels.arrays import to_vector_column
from reelrank.llm.words import (
    Words,
    as_struct,
    sizes_to_offsets,
    factorize_tuples,
    offsets_to_segment_ids,
    expand_ranges,
    segment_sums,
)

SKETCH_SCHEMA = "n_shingles bigint, fingerprint string, signature array<bigint>, bands array<bigint>"

BAND_ROWS = 5

# False negative rate for a pair exactly at the threshold. Applies separately to LSH banding and the estimate filter.
MISS_PROBABILITY = 1e-6

# Odd multiplier for hash mixing: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHashSketcher:
    """Builds and compares MinHash sketches for a given shingle length and Jaccard similarity threshold."""

    def __init__(self, shingle_words: int, threshold: float, bits: int, seed: int):
        if shingle_words < 1 or not 0.5 <= threshold <= 1 or bits not in range(1, 9):
            raise ValueError(
                "Shingles need a word, the threshold lies from 0.5 to 1, and bits from 1 to 8."
            )
        self.shingle_words = shingle_words
        self.bits = bits
        self.seed = seed
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        band_miss_prob = max(1 - threshold**BAND_ROWS, MISS_PROBABILITY)
        self.n_bands = math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob))
        self.n_minima = self.n_bands * BAND_ROWS
        self.chance = 0.5**bits
        match_prob = self.chance + (1 - self.chance) * threshold
        self.lowest_estimate = self._corrected(
            _binomial_lower_bound(self.n_minima, match_prob)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint, packed signature and LSH band keys of each text's shingle set."""
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        shingle_sets = [
            _sorted_unique(hashes[start:end]) for start, end in pairwise(offsets)
        ]
        minhashes = compute_minhash_signatures(
            hashes, offsets, self.n_minima, self.seed
        )
        band_rows = minhashes.reshape(len(texts), self.n_bands, BAND_ROWS).transpose(
            2, 0, 1
        )
        bands = reduce(
            _mix_hash, band_rows, np.arange(self.n_bands, dtype=np.uint64) << 32
        )
        return as_struct(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(
                map(xxhash.xxh3_128_hexdigest, shingle_sets), pa.string()
            ),
            signature=to_vector_column(self.pack(minhashes).view(np.int64)),
            bands=to_vector_column(bands.view(np.int64)),
        )

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each MinHash value into 64-bit words, one bit plane after another."""
        padded = np.pad(minhashes, [(0, 0), (0, -self.n_minima % 64)])
        bit_planes = [
            np.packbits((padded >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.ascontiguousarray(np.hstack(bit_planes)).view(np.uint64)

    def estimate(self, signatures: np.ndarray, signature: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, correcting for random low-bit collisions."""
        mismatches = reduce(np.bitwise_or, np.hsplit(signatures ^ signature, self.bits))
        return self._corrected(
            self.n_minima - np.bitwise_count(mismatches).sum(axis=1, dtype=np.int64)
        )

    def link(self, cell: pa.Table) -> pa.Table:
        """Merge the labels of each ``guest`` row and its similar rows in a cell; return each label's ``root``.

        Exact similarity is computed only for pairs that share a band and pass the estimate filter.
        Already connected rows are skipped, so a group of near-duplicates takes linear time.
        """
        cell = cell.sort_by([("guest", "descending"), ("label", "ascending")])
        labels, groups = np.unique(cell["label"].to_numpy(), return_inverse=True)
        bands, signatures = (
            pc.list_flatten(cell[name])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(cell), -1)
            for name in ("bands", "signature")
        )
        shingle_sets = None
        for row in range(min(pc.sum(cell["guest"]).as_py(), len(cell) - 1)):
            candidates = row + np.flatnonzero(groups[row:] != groups[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            candidates = candidates[
                self.estimate(signatures[candidates], signatures[row])
                >= self.lowest_estimate
            ]
            if len(candidates):
                shingle_sets = shingle_sets or ShingleSets(
                    cell["text"].combine_chunks(), self.shingle_words
                )
                n_intersection, n_union = shingle_sets.overlap(row, candidates)
                matches = candidates[
                    n_intersection * self.threshold.denominator
                    >= n_union * self.threshold.numerator
                ]
                groups_to_merge = np.append(groups[matches], groups[row])
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        return (
            pa.table({"label": cell["label"], "root": labels[groups]})
            .group_by(["label", "root"])
            .aggregate([])
        )

    def _corrected(self, n_matches: int | np.ndarray) -> float | np.ndarray:
        return (n_matches / self.n_minima - self.chance) / (1 - self.chance)


class ShingleSets:
    """Exact (unhashed) shingle sets for a batch of texts.

    Each set is stored as its symmetric difference from the shingles found in a majority of the texts. This
    preserves the symmetric difference between any two sets and makes near-duplicates cheap to compare.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        columns, offsets = Words.of(pc.ascii_lower(texts)).windows(
            shingle_words, keep_short=True
        )
        shingles, shingle_ids = np.unique(
            factorize_tuples(columns), return_inverse=True
        )
        row_starts = np.arange(len(texts) + 1) * len(shingles)
        entries = _sorted_unique(
            row_starts[offsets_to_segment_ids(offsets)] + shingle_ids
        )
        self.sizes = np.diff(np.searchsorted(entries, row_starts))
        majority_ids = np.flatnonzero(
            2 * np.bincount(entries % len(shingles)) > len(texts)
        )
        entries = np.setxor1d(
            entries, (row_starts[:-1, None] + majority_ids).ravel(), assume_unique=True
        )
        self.bounds = np.searchsorted(entries, row_starts)
        self.n_unusual = np.diff(self.bounds)
        self.unusual = entries % len(shingles)
        self.marked = np.zeros(len(shingles), bool)

    def overlap(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between the set at ``row`` and each set in ``others``."""
        row_delta = self.unusual[self.bounds[row] : self.bounds[row + 1]]
        counts = self.n_unusual[others]
        self.marked[row_delta] = True
        n_shared = segment_sums(
            self.marked[self.unusual[expand_ranges(self.bounds[others], counts)]],
            sizes_to_offsets(counts),
        )
        self.marked[row_delta] = False
        total_size = self.sizes[row] + self.sizes[others]
        n_differing = len(row_delta) + counts - 2 * n_shared
        return (total_size - n_differing) // 2, (total_size + n_differing) // 2


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle, including duplicates, and each text's offsets into the hashes."""
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.append(
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64), np.uint64(0)
    )
    columns, offsets = words.windows(shingle_words, keep_short=True)
    return (
        reduce(_mix_hash, (word_hashes[column] for column in columns), np.uint64(0)),
        offsets,
    )


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return each text's minimum shingle hash under each 32-bit permutation, or zeros if it has no shingles."""
    values = (hashes >> 32).astype(np.uint32)
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    permuted = np.empty_like(values)
    factors = (
        np.random.default_rng(seed).integers(
            1 << 32, size=n_permutations, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.zeros((len(has_shingles), n_permutations), np.uint32)
    minhashes[has_shingles] = np.transpose(
        [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in factors
        ]
    )
    return minhashes


def _mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (state ^ values) * MULTIPLIER
    return mixed ^ mixed >> 29


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _binomial_lower_bound(n_trials: int, success_prob: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= MISS_PROBABILITY`` for a binomial variable ``X``."""
    pmf = reduce(np.convolve, [[1 - success_prob, success_prob]] * n_trials)
    return int(np.searchsorted(np.cumsum(pmf), MISS_PROBABILITY, "right"))
