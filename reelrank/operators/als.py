"""Alternating least squares with count-weighted regularisation (Zhou et al., 2008), without biases.

Each iteration updates all user factors and then all movie factors. Ratings carry a small integer ``part``
(a split, a fold or a month), and each :class:`Setup` lists the parts to train on.

The objective matches ``pyspark.ml``'s ALS. That implementation gathers all ratings of a movie in one task,
supports only 32-bit ids and cannot warm-start, so the two trainers here aggregate each movie's
normal equations across tasks instead. Both produce the same factors, and :func:`open_trainer` selects
one based on the catalogue size.
"""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.defaults import ITERATIONS, REGULARISATION, SEED
from reelrank.functions.hashing import hash_bucket, uniform_draw
from reelrank.functions.metrics import prediction_error
from reelrank.kernels.arrays import (
    rebatch,
    to_binary_column,
    to_matrix,
    to_vector_column,
)
from reelrank.kernels.least_squares import (
    Regression,
    BlockLayout,
    accumulate_equations,
    equation_width,
    build_block_layouts,
    compute_part_errors,
    solve,
)
from reelrank.operators.model import FactorModel
from reelrank.operators.partitioning import (
    limited_batches,
    pieces,
    choose_task_count,
    round_up_to_full_waves,
)
from reelrank.operators.ratings import (
    RATING_COLUMNS,
    filter_users,
    is_complete_rating,
    preaggregate_hot_users,
)
from reelrank.operators.refitting import refit_factors
from reelrank.sources.scratch import materialize, release

ROW_SCHEMA = "user_id bigint, movie_id bigint, rating double, part int"

# Per-task limit, in doubles (256 MB), on one model's normal equations. Its movie factors get the same budget.
MAX_TASK_EQUATIONS = 1 << 25

# Models share a pass over the ratings as long as their combined size stays within this fraction of that limit.
MAX_PASS_FRACTION = 0.25

# Approximate sizes, in doubles, of the equations a task solves (32 MB) and of its buffer of unaggregated entries.
STRIPE_NUMBERS = 1 << 22
HELD_NUMBERS = 1 << 21

# Ratings a task groups by block at a time, and target ratings per block. A block holds all ratings of its users.
BUNDLE_RATINGS = 250_000
BLOCK_RATINGS = 500_000

# Python workers receive about one block per Arrow batch, so their memory use is independent of partition size.
# They return partial results in batches of the same size.
BATCH_BYTES = 4 << 20

# Minimum workload (ratings times models) that justifies a separate task.
MIN_TASK_WORK = 50_000
MAX_TASK_RATINGS = 10_000_000

# An initial vector has 1 as its first component. The others are uniform over a zero-centred range of this width.
INIT_SCALE = 0.4


@dataclass(frozen=True)
class Setup:
    """Hyperparameters and training parts for one model."""

    rank: int
    reg: float = REGULARISATION
    parts: tuple[int, ...] = (0,)

    def __post_init__(self):
        if self.rank < 1 or self.reg <= 0:
            raise ValueError(
                f"Rank and regularisation must be positive, but got {self}."
            )


class Score(NamedTuple):
    """A model's error on a set of ratings. Ratings whose user or movie was not seen in training are not scored."""

    n_ratings: int = 0
    n_scored: int = 0
    squared_error: float = 0.0

    @classmethod
    def total(cls, scores: Iterable["Score"]) -> "Score":
        return cls(*map(sum, zip(*scores, strict=True)))

    @property
    def rmse(self) -> float | None:
        return math.sqrt(self.squared_error / self.n_scored) if self.n_scored else None


class Trainer(ABC):
    """Trains one model per config on the same ratings. A *fit* is a trainer-specific handle to a trained model."""

    @abstractmethod
    def iterate(self) -> Iterator[list[Any]]:
        """Yield a list with one fit per config after each iteration."""

    @abstractmethod
    def scores(self, fits: Sequence[Any]) -> list[dict[int, Score]]:
        """Evaluate each fit on every part that has ratings."""

    @abstractmethod
    def model(self, fit: Any, users: Collection[int] | None = None) -> FactorModel:
        """Return a fit's factors, optionally filtered to ``users``. They remain valid after the trainer is closed."""

    @abstractmethod
    def discard(self, fit: Any) -> None:
        """Release the resources held by a fit from an earlier iteration."""

    @abstractmethod
    def close(self) -> None:
        """Release the cached ratings."""

    def fit(self, iterations: int = ITERATIONS) -> list[Any]:
        """Train for the given number of iterations and return one fit per config."""
        if iterations < 1:
            raise ValueError("Training takes at least one iteration.")
        fits = []
        for new_fits in islice(self.iterate(), iterations):
            for fit in fits:
                self.discard(fit)
            fits = new_fits
        return fits


def open_trainer(
    ratings: DataFrame,
    configs: Sequence[Setup],
    seed: int = SEED,
    start: DataFrame | None = None,
    movie_counts: DataFrame | None = None,
) -> closing[Trainer]:
    """Create a trainer for ``configs``. If ``ratings`` has no ``part`` column, all rows are assigned to part 0.

    Movie factors are initialised randomly from ``seed``, or warm-started from the ``(movie_id, features)``
    rows of ``start``, with zeros for missing movies. Passing ``movie_counts``, ``(movie_id, n_ratings)`` rows
    that sum to each movie's rating count, avoids a scan of the ratings.
    """
    rank = max(config.rank for config in configs)
    part = F.col("part") if "part" in ratings.columns else F.lit(0)
    ratings = (
        ratings.filter(is_complete_rating())
        .select(*RATING_COLUMNS, part.alias("part"))
        .to(StructType.fromDDL(ROW_SCHEMA))
    )
    rating_counts = (
        ratings.withColumn("n_ratings", F.lit(1))
        if movie_counts is None
        else movie_counts
    )
    movies = rating_counts.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings")
    )
    if start is None:
        features = F.transform(
            F.sequence(F.lit(0), F.lit(rank - 1)),
            lambda i: F.when(i == 0, 1.0).otherwise(
                (uniform_draw(seed, i, "movie_id") - 0.5) * INIT_SCALE
            ),
        )
    else:
        movies = movies.join(start, "movie_id", "left")
        features = F.coalesce(
            F.col("features").cast("array<double>"), F.array_repeat(F.lit(0.0), rank)
        )
    movies = movies.withColumn("features", features)
    # Evaluating a fit requires two vectors per movie: the previous and the current one.
    max_movies = MAX_TASK_EQUATIONS // (2 * rank)
    catalogue = movies.limit(max_movies + 1).toArrow().sort_by("movie_id")
    if len(catalogue) <= max_movies:
        return closing(BlockTrainer(ratings, configs, catalogue))
    return closing(JoinTrainer(ratings, configs, movies.drop("n_ratings")))


class JoinTrainer(Trainer):
    """Keeps user and movie factors in DataFrames and joins them to the ratings for every update.

    Supports catalogues of any size. Its fits are :class:`FactorModel` objects.
    """

    def __init__(self, ratings: DataFrame, configs: Sequence[Setup], start: DataFrame):
        self._ratings = ratings.persist()
        self._setups = configs
        self._start = materialize(start)

    def iterate(self) -> Iterator[list[FactorModel]]:
        return map(list, zip(*map(self._models, self._setups), strict=True))

    def scores(self, fits: Sequence[FactorModel]) -> list[dict[int, Score]]:
        return [self._scores(fit) for fit in fits]

    def model(
        self, fit: FactorModel, users: Collection[int] | None = None
    ) -> FactorModel:
        return (
            fit if users is None else replace(fit, users=filter_users(fit.users, users))
        )

    def discard(self, fit: FactorModel) -> None:
        release(fit.users)
        release(fit.movies)

    def close(self) -> None:
        self._ratings.unpersist()

    def _models(self, config: Setup) -> Iterator[FactorModel]:
        ratings = self._ratings.filter(F.col("part").isin(list(config.parts)))
        movie_factors = self._start.withColumn(
            "features", F.slice("features", 1, config.rank)
        )
        while True:
            user_factors = materialize(
                refit_factors(
                    ratings, "user_id", movie_factors, config.rank, config.reg
                )
            )
            movie_factors = materialize(
                refit_factors(
                    ratings, "movie_id", user_factors, config.rank, config.reg
                )
            )
            yield FactorModel(user_factors, movie_factors, config.rank)

    def _scores(self, model: FactorModel) -> dict[int, Score]:
        aggregates = (
            F.count("*"),
            F.count("prediction"),
            F.coalesce(F.sum(prediction_error() * prediction_error()), F.lit(0.0)),
        )
        part_totals = model.predict_all(self._ratings).groupBy("part").agg(*aggregates)
        return {part: Score(*totals) for part, *totals in part_totals.collect()}


class BlockFit(NamedTuple):
    """The movie factors of a fit, with one row per catalogue movie.

    User factors are not stored; tasks recompute them from the ``previous`` movie factors as needed.
    ``known`` is a mask of the movies that have training ratings.
    """

    parts: tuple[int, ...]
    reg: float
    previous: np.ndarray
    vectors: np.ndarray | None = None
    known: np.ndarray | None = None


# Each block has three layouts: training ratings (of any config) by user and by movie, and held-out ratings by user.
# Each pass reads only the layouts it needs. An empty layout is None.
BY_USER, BY_MOVIE, HELD_OUT = LAYOUTS = ("by_user", "by_movie", "held_out")
Block = tuple[BlockLayout | None, ...]

# Entries are sent to Python as two array columns, because Spark's row-to-Arrow conversion has per-column overhead.
ENTRY_ARRAYS = {
    "integers": ("block", "user_id", "movie_id", "part", "n_ratings"),
    "reals": ("mean", "scatter"),
}

# A bundle holds packed records for one block: single ratings or, if ``merged``, pre-aggregated duplicates.
BUNDLE_SCHEMA = "block int, merged boolean, records binary"
SINGLE_RECORD = np.dtype(
    [("user_id", "<i8"), ("movie_id", "<i8"), ("mean", "<f8"), ("part", "<i2")]
)
MERGED_RECORD = np.dtype(
    [*SINGLE_RECORD.descr, ("n_ratings", "<i8"), ("scatter", "<f8")]
)

# Movies are partitioned round-robin into stripes. A partial result holds summed equations or unaggregated
# entries, and ``places`` gives their movies' indices within the stripe.
PARTIAL_SCHEMA = "fit int, stripe int, summed boolean, places binary, numbers binary"


class BlockTrainer(Trainer):
    """Shuffles the ratings once into cached user blocks and broadcasts the movie factors.

    In each iteration, a task updates its users' factors and pre-aggregates the normal equations of frequently
    rated movies. It emits these partial sums along with the few unaggregated entries of long-tail movies, so
    task output does not grow with the catalogue. A hot movie is spread across all tasks, and a hot user is
    first pre-aggregated to one entry per movie and part. Configs share a pass as long as they fit within
    ``MAX_PASS_FRACTION``. Every pass starts from the cached blocks, so the lineage never grows and losing an
    executor only requires recomputing its blocks.
    """

    def __init__(
        self, ratings: DataFrame, configs: Sequence[Setup], catalogue: pa.Table
    ):
        rank = max(config.rank for config in configs)
        initial_factors = to_matrix(catalogue["features"], rank)
        counts = catalogue["n_ratings"].to_numpy()
        n_ratings = int(counts.sum())
        self._spark = ratings.sparkSession
        self._movie_ids = catalogue["movie_id"].to_numpy()
        self._start = [
            BlockFit(config.parts, config.reg, initial_factors[:, : config.rank])
            for config in configs
        ]
        total_work = n_ratings * len(configs)
        max_task_work = MAX_TASK_RATINGS * len(configs)
        self._tasks = round_up_to_full_waves(
            self._spark,
            choose_task_count(self._spark, total_work, MIN_TASK_WORK, max_task_work),
        )
        # Pre-aggregate a movie if its raw entries would be larger than one set of normal equations per task.
        n_common = np.count_nonzero(
            counts * (rank + 2) > self._tasks * equation_width(rank)
        )
        self._common = np.argsort(-counts, kind="stable")[
            : min(n_common, MAX_TASK_EQUATIONS // equation_width(rank))
        ]
        pack_blocks = partial(
            _pack_blocks,
            self._movie_ids,
            [part for config in configs for part in config.parts],
        )
        n_blocks = self._tasks * pieces(n_ratings, self._tasks * BLOCK_RATINGS)
        # Grouping individual rows would sort a whole input split in each task. Bundles are streamed out instead.
        self._blocks = (
            preaggregate_hot_users(ratings, "part")
            .withColumn("block", hash_bucket("user_id", n_blocks))
            .select(
                *(
                    F.array(*names).alias(array_name)
                    for array_name, names in ENTRY_ARRAYS.items()
                )
            )
            .mapInArrow(_bundle_entries, BUNDLE_SCHEMA)
            .repartitionById(self._tasks, "block")
            .sortWithinPartitions("block")
            .mapInArrow(
                pack_blocks, ", ".join(f"{layout} binary" for layout in LAYOUTS)
            )
            .persist()
        )

    def iterate(self) -> Iterator[list[BlockFit]]:
        pending = self._start
        while True:
            fits = [
                fit for group in self._passes(pending) for fit in self._refit(group)
            ]
            pending = [
                BlockFit(fit.parts, fit.reg, previous=fit.vectors) for fit in fits
            ]
            yield fits

    def scores(self, fits: Sequence[BlockFit]) -> list[dict[int, Score]]:
        return [
            scores for group in self._passes(fits) for scores in self._scores(group)
        ]

    def model(self, fit: BlockFit, users: Collection[int] | None = None) -> FactorModel:
        with self._over_blocks(
            [fit],
            [BY_USER],
            _compute_user_vectors,
            "user_id bigint, features array<double>",
        ) as vectors:
            user_factors = materialize(
                vectors if users is None else filter_users(vectors, users)
            )
        movie_factors = {
            "movie_id": self._movie_ids[fit.known],
            "features": to_vector_column(fit.vectors[fit.known]),
        }
        return FactorModel(
            user_factors,
            self._spark.createDataFrame(pa.table(movie_factors)),
            fit.vectors.shape[1],
        )

    def discard(self, fit: BlockFit) -> None:
        """Do nothing, since a fit holds only in-memory arrays."""

    def close(self) -> None:
        self._blocks.unpersist()

    def _passes(self, fits: Sequence[BlockFit]) -> list[Sequence[BlockFit]]:
        passes, remaining_budget = [], -1
        for fit in fits:
            equations_size = len(self._common) * equation_width(fit.previous.shape[1])
            fit_size = fit.previous.size + (
                equations_size if fit.vectors is None else fit.vectors.size
            )
            if fit_size > remaining_budget:
                passes.append([])
                remaining_budget = MAX_TASK_EQUATIONS * MAX_PASS_FRACTION
            passes[-1].append(fit)
            remaining_budget -= fit_size
        return passes

    @contextmanager
    def _over_blocks(
        self,
        fits: Sequence[BlockFit],
        layouts: Sequence[str],
        partition_fn: Callable,
        schema: str,
    ) -> Iterator[DataFrame]:
        """Apply ``partition_fn(fits, blocks)`` to each partition. The result is valid only while ``fits`` is broadcast."""
        broadcast_fits = self._spark.sparkContext.broadcast(
            [tuple(fit) for fit in fits]
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return partition_fn(
                [BlockFit(*fit) for fit in broadcast_fits.value],
                _unpack_blocks(batches),
            )

        try:
            with limited_batches(self._spark, BATCH_BYTES):
                yield self._blocks.select(*layouts).mapInArrow(
                    process_partition, schema
                )
        finally:
            broadcast_fits.destroy()

    def _refit(self, fits: Sequence[BlockFit]) -> Iterator[BlockFit]:
        n_movies = len(self._movie_ids)
        settings = [(fit.previous.shape[1], fit.reg) for fit in fits]
        equations_size = n_movies * sum(equation_width(rank) for rank, _ in settings)
        parallelism = min(self._tasks, self._spark.sparkContext.defaultParallelism)
        n_stripes = max(parallelism, pieces(equations_size, STRIPE_NUMBERS))
        compute_partials = partial(_compute_movie_partials, self._common, n_stripes)
        solve_stripes = partial(_solve_stripes, settings, n_movies, n_stripes)
        with self._over_blocks(
            fits, [BY_USER, BY_MOVIE], compute_partials, PARTIAL_SCHEMA
        ) as partials:
            stripes = partials.repartitionById(n_stripes, "stripe")
            solutions = stripes.mapInArrow(
                solve_stripes, "fit int, stripe int, vectors binary, known binary"
            ).toArrow()
        for index, fit in enumerate(fits):
            movie_factors = np.zeros(fit.previous.shape)
            is_known = np.zeros(n_movies, bool)
            for row in solutions.filter(
                solutions["fit"].to_numpy() == index
            ).to_pylist():
                movie_factors[row["stripe"] :: n_stripes] = np.frombuffer(
                    row["vectors"]
                ).reshape(-1, movie_factors.shape[1])
                is_known[row["stripe"] :: n_stripes] = np.frombuffer(row["known"], bool)
            yield fit._replace(vectors=movie_factors, known=is_known)

    def _scores(self, fits: Sequence[BlockFit]) -> list[dict[int, Score]]:
        with self._over_blocks(
            fits,
            [BY_USER, HELD_OUT],
            _compute_block_errors,
            "fit int, part int, sums array<double>",
        ) as errors:
            totals = (
                errors.groupBy("fit", "part")
                .agg(*(F.sum(F.col("sums")[i]) for i in range(3)))
                .collect()
            )
        scores = [{} for _ in fits]
        for index, part, n_ratings, n_scored, squared_error in totals:
            scores[index][part] = Score(int(n_ratings), int(n_scored), squared_error)
        return scores


def _bundle_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch(batches, BUNDLE_RATINGS):
        entries = {}
        for array_name, names in ENTRY_ARRAYS.items():
            entries.update(
                zip(
                    names,
                    pc.list_flatten(table[array_name])
                    .to_numpy()
                    .reshape(len(table), -1)
                    .T,
                    strict=True,
                )
            )
        order = np.sort(entries["block"] << 32 | np.arange(len(table))) & 0xFFFFFFFF
        is_merged = (entries["n_ratings"] > 1)[order]
        for merged, record_dtype in ((False, SINGLE_RECORD), (True, MERGED_RECORD)):
            row_indices = order[is_merged == merged]
            records = np.empty(len(row_indices), record_dtype)
            for name in record_dtype.names:
                records[name] = entries[name][row_indices]
            block_ids = entries["block"][row_indices].astype(np.int32)
            starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
            bundles = to_binary_column(records, starts)
            yield pa.record_batch(
                {
                    "block": block_ids[starts],
                    "merged": np.full(len(starts), merged),
                    "records": bundles,
                }
            )


def _iter_block_entries(
    bundles: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate each block's bundles into column arrays. The input must be sorted by block."""
    rows = (
        row
        for batch in bundles
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return (
        _concat_bundles(block_bundles)
        for _, block_bundles in groupby(rows, itemgetter(0))
    )


def _concat_bundles(
    bundles: Iterable[tuple[int, bool, bytes]],
) -> dict[str, np.ndarray]:
    buffers = bytearray(), bytearray()
    for _, merged, records in bundles:
        buffers[merged].extend(records)
    single_records = np.frombuffer(buffers[False], SINGLE_RECORD)
    merged_records = np.frombuffer(buffers[True], MERGED_RECORD)
    entries = {
        name: np.concatenate([single_records[name], merged_records[name]])
        for name in SINGLE_RECORD.names
    }
    for name, default in (("n_ratings", 1), ("scatter", 0)):
        entries[name] = np.pad(
            merged_records[name], (len(single_records), 0), constant_values=default
        )
    return entries


def _pack_blocks(
    movie_ids: np.ndarray, learned_parts: list[int], bundles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each block layout to one binary value, which Spark can cache and return without conversion."""
    for entries in _iter_block_entries(bundles):
        is_train = np.isin(entries["part"], learned_parts)
        # Release each column as soon as it is split, to avoid holding two copies of the block in memory.
        train, held_out = {}, {}
        while entries:
            name, values = entries.popitem()
            train[name], held_out[name] = values[is_train], values[~is_train]
        train, held_out = (
            build_block_layouts(split, movie_ids) if len(split["part"]) else ((), ())
            for split in (train, held_out)
        )
        yield pa.record_batch(
            [[pickle.dumps(tuple(layout), 5)] for layout in (*train, held_out[0])],
            names=LAYOUTS,
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for block in zip(*batch.columns, strict=True):
            layouts = (pickle.loads(layout.as_buffer()) for layout in block)
            yield tuple(BlockLayout(*fields) if fields else None for fields in layouts)


def _compute_movie_partials(
    common: np.ndarray, n_stripes: int, fits: list[BlockFit], blocks: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    """Update a task's user factors, then emit partial sums for ``common`` movies and raw entries for the rest."""
    movie_slots = np.full(len(fits[0].previous), -1, np.int32)
    movie_slots[common] = np.arange(len(common))
    partial_sums = [
        np.zeros((len(common), equation_width(fit.previous.shape[1]))) for fit in fits
    ]
    buffers = [[] for _ in fits]

    def flush_buffers() -> Iterator[pa.RecordBatch]:
        for index, buffer in enumerate(buffers):
            if buffer:
                yield from _partition_partials(
                    index,
                    n_stripes,
                    *map(np.concatenate, zip(*buffer, strict=True)),
                    summed=False,
                )
                buffer.clear()

    for by_user, by_movie in filter(all, blocks):
        block_slots = movie_slots[by_movie.ids]
        for parts in {fit.parts for fit in fits}:
            user_regression = Regression(by_user, parts)
            movie_regression = Regression(by_movie, parts)
            for fit, equations, buffer in zip(fits, partial_sums, buffers, strict=True):
                if fit.parts == parts:
                    user_factors = user_regression.fit(fit.previous, fit.reg)
                    movie_regression.add_equations(equations, block_slots, user_factors)
                    buffer.append(
                        movie_regression.entries(user_factors, block_slots < 0)
                    )
                    if (
                        sum(
                            entries.size
                            for fit_buffer in buffers
                            for _, entries in fit_buffer
                        )
                        > HELD_NUMBERS
                    ):
                        yield from flush_buffers()
    yield from flush_buffers()
    for index, equations in enumerate(partial_sums):
        yield from _partition_partials(index, n_stripes, common, equations, summed=True)


def _partition_partials(
    index: int, n_stripes: int, movies: np.ndarray, numbers: np.ndarray, summed: bool
) -> Iterator[pa.RecordBatch]:
    """Partition one fit's ``numbers`` by movie stripe, skipping rows with no ratings and copying one batch at a time."""
    local_indices, stripe_ids = np.divmod(movies.astype(np.int32), np.int32(n_stripes))
    rated_indices = np.flatnonzero(numbers[:, -1] > 0)
    width = numbers.shape[1]
    order = rated_indices[np.argsort(stripe_ids[rated_indices], kind="stable")]
    batch_size = pieces(BATCH_BYTES, width * numbers.itemsize)
    for start in range(0, len(order), batch_size):
        row_indices = order[start : start + batch_size]
        stripes, stripe_starts = np.unique(stripe_ids[row_indices], return_index=True)
        yield pa.record_batch(
            {
                "fit": np.full_like(stripes, index),
                "stripe": stripes,
                "summed": np.full(len(stripes), summed),
                "places": to_binary_column(local_indices[row_indices], stripe_starts),
                "numbers": to_binary_column(
                    numbers[row_indices].ravel(), stripe_starts * width
                ),
            }
        )


def _solve_stripes(
    settings: list[tuple[int, float]],
    n_movies: int,
    n_stripes: int,
    shares: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate partial results as they arrive to avoid a sort, then solve the normal equations per fit and stripe."""
    totals = {}
    for batch in shares:
        for index, stripe, summed, index_bytes, value_bytes in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if (index, stripe) not in totals:
                stripe_size = len(range(stripe, n_movies, n_stripes))
                totals[index, stripe] = np.zeros(
                    (stripe_size, equation_width(settings[index][0]))
                )
            local_indices = np.frombuffer(index_bytes, np.int32)
            rows = np.frombuffer(value_bytes).reshape(len(local_indices), -1)
            if summed:
                totals[index, stripe][local_indices] += rows
            else:
                accumulate_equations(totals[index, stripe], local_indices, rows)
    for (index, stripe), equations in totals.items():
        yield pa.record_batch(
            {
                "fit": np.int32([index]),
                "stripe": np.int32([stripe]),
                "vectors": [solve(equations, *settings[index]).tobytes()],
                "known": [(equations[:, -1] > 0).tobytes()],
            }
        )


def _compute_block_errors(
    fits: list[BlockFit], blocks: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    for train, held_out in blocks:
        layouts = [layout for layout in (train, held_out) if layout]
        user_ids, user_indices = np.unique(
            np.concatenate([layout.ids for layout in layouts]), return_inverse=True
        )
        user_indices = np.split(user_indices, [len(layouts[0].ids)])
        for index, fit in enumerate(fits):
            user_factors = np.zeros((len(user_ids), fit.vectors.shape[1]))
            is_known = np.zeros(len(user_ids), bool)
            if train:
                regression = Regression(train, fit.parts)
                user_factors[user_indices[0]], is_known[user_indices[0]] = (
                    regression.fit(fit.previous, fit.reg),
                    regression.counts > 0,
                )
            for layout, row_indices in zip(layouts, user_indices, strict=False):
                sums = compute_part_errors(
                    layout,
                    user_factors[row_indices],
                    is_known[row_indices],
                    fit.vectors,
                    fit.known,
                )
                parts = np.flatnonzero(sums[:, 0]).astype(np.int32)
                columns = {
                    "fit": np.full_like(parts, index),
                    "part": parts,
                    "sums": to_vector_column(sums[parts]),
                }
                yield pa.record_batch(columns)


def _compute_user_vectors(
    fits: list[BlockFit], blocks: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    (fit,) = fits
    for (by_user,) in filter(all, blocks):
        regression = Regression(by_user, fit.parts)
        is_known = regression.counts > 0
        user_factors = regression.fit(fit.previous, fit.reg)[is_known]
        yield pa.record_batch(
            {
                "user_id": by_user.ids[is_known],
                "features": to_vector_column(user_factors),
            }
        )
