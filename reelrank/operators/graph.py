"""Algorithms on the bipartite user-movie graph, in which each rating is an edge."""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.defaults import MIN_SUPPORT_THRESHOLD
from reelrank.kernels.graphs import find_pruned_movies, find_connected_components
from reelrank.operators.joins import join_lookup
from reelrank.operators.partitioning import choose_task_count
from reelrank.operators.ratings import (
    RATING_KEY_COLUMNS,
    ROWS_PER_TASK_RANGE,
    get_distinct_users,
    select_movie_ids,
    partition_by_user,
    select_rating_pairs,
)
from reelrank.sources.scratch import (
    cached,
    new_scratch_folder,
    materialize,
    scratch_scope,
)

MIN_CORE_MOVIES = 10

# Maximum number of edges to process in a single task.
TASK_EDGES = 1_000_000

# Pruning that continues beyond this many passes is treated as a cascade.
PASSES_BEFORE_CASCADE = 2


def support_core(
    ratings: DataFrame,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    min_movies: int = MIN_CORE_MOVIES,
) -> DataFrame:
    """Filter ratings to the bipartite k-core: the largest subgraph whose users and movies all have enough support.

    Within the core, a movie needs more than ``more_than`` distinct users, and a user at least ``min_movies``
    distinct movies. The remaining movies determine the remaining users, so they are the only state:
    each pass reads the cached pairs in user order and shuffles just a count per movie.
    """
    spark = ratings.sparkSession
    user_folder = new_scratch_folder(spark)
    movie_folder = new_scratch_folder(spark)
    distinct_pairs = select_rating_pairs(partition_by_user(ratings)).distinct()
    with scratch_scope(spark), cached(
        _filter_active_users(distinct_pairs, min_movies)
    ) as pairs:
        remaining_pairs = pairs
        for iteration in count():
            support = materialize(
                remaining_pairs.groupBy("movie_id").agg(F.count("*").alias("n_users"))
            )
            if support.filter(F.col("n_users") <= more_than).isEmpty():
                break
            movies = select_movie_ids(support.filter(F.col("n_users") > more_than))
            if iteration >= PASSES_BEFORE_CASCADE:
                pruned_movies = _find_cascading_removals(
                    remaining_pairs, support, more_than, min_movies
                )
                movies = materialize(
                    movies.join(pruned_movies, "movie_id", "left_anti")
                )
            remaining_pairs = _filter_active_users(
                join_lookup(pairs, movies, "movie_id", "left_semi"), min_movies
            )
        users, movies = materialize(
            get_distinct_users(remaining_pairs), user_folder
        ), materialize(select_movie_ids(support), movie_folder)
    # If the core is too large to broadcast, the join sorts the ratings, so scale the task count with them.
    core_ratings = ratings
    n_tasks = choose_task_count(spark, ratings.count(), *ROWS_PER_TASK_RANGE)
    for core_ids, key in ((users, "user_id"), (movies, "movie_id")):
        core_ratings = join_lookup(
            core_ratings, core_ids, key, "left_semi", skewed_like=ratings, tasks=n_tasks
        )
    return core_ratings.select(*ratings.columns)


def rating_components(ratings: DataFrame) -> DataFrame:
    """Count the users, movies and ratings of each connected component, identified by its lowest user ID.

    Each user is contracted into their anchor, the lowest movie ID they rated. This leaves a much smaller
    movie-only graph, with an edge from each anchor to the other movies of its users.
    """
    pairs = (
        partition_by_user(ratings)
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.sum("n_ratings").alias("n_ratings"))
    )
    with_anchor = pairs.withColumn(
        "anchor", F.min("movie_id").over(Window.partitionBy("user_id"))
    )
    edges = materialize(
        with_anchor.groupBy("anchor", "movie_id").agg(
            F.min("user_id").alias("lowest_user"),
            F.count("*").alias("n_users"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )
    per_movie = edges.groupBy(F.col("movie_id").alias("node")).agg(
        F.min("lowest_user").alias("lowest_user"),
        F.sum(F.when(F.col("anchor") == F.col("movie_id"), F.col("n_users"))).alias(
            "n_anchored"
        ),
        F.sum("n_ratings").alias("n_ratings"),
    )
    labels = connected_components(edges.select("anchor", "movie_id"))
    components = per_movie.join(labels, "node", "left").groupBy(
        F.coalesce("label", "node").alias("label")
    )
    return components.agg(
        F.min("lowest_user").alias("component_id"),
        F.sum("n_anchored").alias("n_users"),
        F.count("*").alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
    ).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` with one label per connected component of two-column ``edges``, ignoring self-loops.

    While the graph is too large for one task, every node merges into the member of its neighbourhood
    with the lowest hash. That shrinks any graph by a constant factor on average, including long paths
    (randomised contraction; Bögeholz et al., 2020).
    """
    edges = edges.toDF("left", "right").filter("left != right")
    label_mappings = []
    for seed in count():
        if edges.count() <= TASK_EDGES:
            break
        endpoints = F.explode(F.array("left", "right"))
        neighbours = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("other")
        )
        min_hash_node = F.min_by("other", F.xxhash64(F.lit(seed), "other"))
        mapping = materialize(
            neighbours.groupBy("node").agg(min_hash_node.alias("label"))
        )
        contracted_edges = _relabel(_relabel(edges, "left", mapping), "right", mapping)
        edges = materialize(
            contracted_edges.select(
                F.least("left", "right").alias("left"),
                F.greatest("left", "right").alias("right"),
            )
            .filter("left != right")
            .distinct()
        )
        label_mappings.append(mapping)

    def label_components(rows: pa.Table) -> pa.Table:
        return pa.table(
            list(
                find_connected_components(
                    rows["left"].to_numpy(), rows["right"].to_numpy()
                )
            ),
            ["node", "label"],
        )

    labels = materialize(
        edges.groupBy().applyInArrow(label_components, "node bigint, label bigint")
    )
    for mapping in reversed(label_mappings):
        labels = materialize(_relabel(mapping, "label", labels))
    return labels


def _filter_active_users(pairs: DataFrame, min_movies: int) -> DataFrame:
    with_counts = pairs.withColumn(
        "n_movies", F.count("*").over(Window.partitionBy("user_id"))
    )
    return with_counts.filter(F.col("n_movies") >= min_movies)


def _find_cascading_removals(
    remaining_pairs: DataFrame, support: DataFrame, more_than: int, min_movies: int
) -> DataFrame:
    """Find movies that later passes would prune in a cascade, each removal dropping users the next movie needs.

    Cascades run through the lowest-support movies, so a single task simulates pruning on as many of those
    as fit. This is only an optimization to save passes; the next pass rechecks all movies.
    """
    sort_cols = ["n_users", "movie_id"]
    lowest_support = support.orderBy(*sort_cols).limit(
        TASK_EDGES // (more_than + 1) + 1
    )
    candidates = lowest_support.withColumn(
        "edges", F.sum("n_users").over(Window.orderBy(*sort_cols))
    ).filter(f"edges <= {TASK_EDGES}")

    def simulate_pruning(edges: pa.Table) -> pa.Table:
        columns = (
            edges[name].to_numpy() for name in ("user_id", "movie_id", "n_movies")
        )
        return pa.table(
            {"movie_id": find_pruned_movies(*columns, more_than, min_movies)}
        )

    return (
        remaining_pairs.join(F.broadcast(candidates), "movie_id", "left_semi")
        .groupBy()
        .applyInArrow(simulate_pruning, "movie_id bigint")
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = join_lookup(rows, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*rows.columns)
