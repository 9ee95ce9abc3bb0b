"""Streaming jobs that serve from a stored model between training runs.

Jobs that persist their tables or run multiple batches first materialize their lookup tables sorted by
user. These copies survive restarts and let each batch read only the Parquet pages containing its users.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import TOP_K, REGULARISATION, RETRAIN_RANK, MIN_SUPPORT_THRESHOLD
from reelrank.plans.models import MOVIES, select_stored_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Store
from reelrank.streaming.lookups import BatchUsers, materialize_sorted_by_user
from reelrank.streaming.runner import run_stream

RESPONSE_SCHEMA = "request_id bigint, list_position int, user_id bigint, movie_id bigint, title string, prediction double"
VECTOR_SCHEMA = (
    "user_id bigint, n_ratings bigint, features array<double>, equations array<double>"
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with a null ``user_id`` and deduplicate by ``request_id``."""
    return ops.deduplicate_by_key(
        requests.filter(F.col("user_id").isNotNull()), "request_id"
    )


def stream_recommend_on_request(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append recommendations to ``answers`` once per request. Users without ratings or a vector get none.

    A user with multiple requests in a batch is scored only once.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    model = select_stored_model(data, rank)
    eligible = ops.eligible_movies(data.ratings, data.movies, more_than)
    rated_pairs, user_vectors = ops.select_rating_pairs(data.ratings), model.users
    if output_dir or files_per_batch or poll_seconds:
        rated_pairs = materialize_sorted_by_user(
            rated_pairs.distinct(), store, "pairs_by_user"
        )
        user_vectors = materialize_sorted_by_user(
            user_vectors, store, f"rank_{model.rank}_vectors_by_user"
        )
    responses = store.table("answers", RESPONSE_SCHEMA)

    def serve_requests(requests: DataFrame, label: str) -> None:
        batch_users = BatchUsers(ops.get_distinct_users(requests))
        recommendations = ops.recommend(
            replace(model, users=batch_users.pick(user_vectors)),
            batch_users.pick(rated_pairs),
            eligible,
            k,
        )
        responses.append(
            ops.join_lookup(
                requests,
                materialize(ops.attach_titles(recommendations, eligible)),
                "user_id",
            ),
            label,
        )

    run_stream(
        deduplicate_requests(data.stream("score_requests", files_per_batch)),
        serve_requests,
        store,
        "answer",
        poll_seconds,
    )
    return responses.read()


def stream_user_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int | None = None,
    reg: float = REGULARISATION,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Refit user vectors against the stored movie vectors as ratings arrive, and upsert them into ``user_vectors``.

    Each row also stores the user's normal equations, which have a fixed size. Historical ratings are
    included on the user's first event, and later events are added incrementally.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    model = select_stored_model(data, rank, RETRAIN_RANK, [MOVIES])
    movie_vectors, rank = model.movies, model.rank
    ratings = data.ratings.select("user_id", "row_key", "movie_id", "rating")
    if output_dir or files_per_batch or poll_seconds:
        ratings = materialize_sorted_by_user(ratings, store, "ratings_by_user")
    table = store.table("user_vectors", VECTOR_SCHEMA, ["user_id"])

    def upsert_user_vectors(batch: DataFrame, label: str) -> None:
        users = materialize(
            ops.get_distinct_users(
                ops.join_lookup(
                    batch, ops.select_movie_ids(movie_vectors), "movie_id", "left_semi"
                )
            )
        )
        existing_equations = (
            BatchUsers(users).pick(table.read()).select("user_id", "equations")
        )
        new_user_history = BatchUsers(
            users.join(existing_equations, "user_id", "left_anti")
        ).pick(ratings)
        new_equations = ops.aggregate_normal_equations(
            ops.append_ratings(new_user_history, batch), "user_id", movie_vectors, rank
        )
        merged_equations = ops.add_equations(
            existing_equations.unionByName(new_equations), "user_id", rank
        )
        table.upsert(
            ops.solve_normal_equations(
                merged_equations, rank, reg
            ).sortWithinPartitions("user_id"),
            label,
        )

    events = ops.as_ratings(
        ops.clean_events(data.stream("rating_feed", files_per_batch))
    )
    run_stream(events, upsert_user_vectors, store, "user-vectors", poll_seconds)
    return table.read().select(
        "user_id",
        "n_ratings",
        *(F.col("features")[i].alias(f"f{i}") for i in range(rank)),
    )


JOBS = (stream_recommend_on_request, stream_user_vectors)
