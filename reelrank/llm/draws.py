"""Deterministic sampling for source mixtures. Each shard can be sampled independently, in any task."""

from collections.abc import Sequence

import numpy as np

FEISTEL_ROUNDS = 6

# Number of shards, or subgroups of shards, that sample sequentially from their group's quotas.
SHARDS_PER_GROUP = 64

# Odd multiplier for bit mixing: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (total - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return shares


def sample_source_counts(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial source counts in proportion to the quotas, resampling slots that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def sample_shard_counts(
    shard: int, shard_slots: int, quotas: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source slot counts in all preceding shards and in this shard.

    Sampling is hierarchical: groups of shards sample their counts first, then each shard samples from
    its group's remaining quotas. Across all shards, every source therefore gets exactly its quota.
    """
    offsets, n_shards = np.zeros_like(quotas), 1
    while n_shards * shard_slots < quotas.sum():
        n_shards *= SHARDS_PER_GROUP
    while n_shards > 1:
        rng = np.random.default_rng([seed, shard // n_shards, n_shards])
        n_shards //= SHARDS_PER_GROUP
        for _ in range(shard // n_shards % SHARDS_PER_GROUP):
            preceding_counts = sample_source_counts(rng, n_shards * shard_slots, quotas)
            offsets = offsets + preceding_counts
            quotas = quotas - preceding_counts
        quotas = sample_source_counts(
            rng, min(n_shards * shard_slots, quotas.sum()), quotas
        )
    return offsets, quotas


def permute(indexes: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """Map indexes through a pseudorandom permutation of ``0 .. size - 1`` without materialising it.

    A Feistel network permutes the range up to the next power of four, and is reapplied to values of
    ``size`` or more (cycle walking; Black and Rogaway, 2002).
    """
    half_bits = max(1, -(-(size - 1).bit_length() // 2))
    round_keys = np.random.SeedSequence(key).generate_state(FEISTEL_ROUNDS, np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left, right = np.divmod(values[pending], np.uint64(1 << half_bits))
        for round_key in round_keys:
            mixed = (right + round_key) * MULTIPLIER
            left, right = (
                right,
                left ^ (mixed ^ mixed >> 32) * MULTIPLIER >> 64 - half_bits,
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
