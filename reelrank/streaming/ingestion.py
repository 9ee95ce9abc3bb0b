"""Streaming jobs that ingest ratings and incrementally update their aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import MIN_SUPPORT_THRESHOLD
from reelrank.functions.lines import RATINGS_FILE
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import FIRST_RUN, Store
from reelrank.streaming.runner import run_stream

LINE_ORIGIN_SCHEMA = "folder string, byte_offset bigint"
MOVIE_STATS_SCHEMA = "movie_id bigint, n_new bigint, n_ratings bigint, avg_rating double, is_supported boolean"
SUPPORT_SCHEMA = (
    "movie_id bigint, n_stored bigint, event_id bigint, reached_at timestamp"
)


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append incoming rating lines to ``streamed_ratings``, quarantining malformed ones in ``streamed_rejects``."""
    store = Store(spark, output_dir)
    ratings = store.table(
        "streamed_ratings",
        f"{LINE_ORIGIN_SCHEMA}, user_id bigint, movie_id bigint, rating double",
    )
    rejects = store.table("streamed_rejects", f"{LINE_ORIGIN_SCHEMA}, line_text string")

    def write_batch(batch: DataFrame, label: str) -> None:
        rejects.append(batch.filter("NOT well_formed"), label)
        ratings.append(batch.filter("well_formed"), label)

    lines = ops.filter_by_file_name(
        Dataset(spark, data_dir).stream("csv_lines", files_per_batch), RATINGS_FILE
    )
    run_stream(
        ops.clear_parsed_text(ops.parse_ratings(lines)),
        write_batch,
        store,
        "ingest",
        poll_seconds,
    )
    return ratings.read()


def stream_upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest rating for each user-movie pair into ``latest_ratings``.

    A running maximum per pair ignores redelivered and stale events, however late they arrive.
    """
    store = Store(spark, output_dir)
    table = store.table(
        "latest_ratings", ops.LATEST_EVENTS_SCHEMA, ops.RATING_KEY_COLUMNS
    )
    events = ops.filter_complete_events(
        Dataset(spark, data_dir).stream("rating_feed", files_per_batch)
    )
    latest = events.groupBy(*ops.RATING_KEY_COLUMNS).agg(
        F.max(F.struct("effective_at", "event_id", "rating")).alias("latest")
    )
    run_stream(
        latest.select(*ops.RATING_KEY_COLUMNS, "latest.*"),
        table.upsert,
        store,
        "upsert",
        poll_seconds,
    )
    return table.read()


def stream_movie_rating_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each movie's rating count, mean rating and eligibility in ``movie_stats``.

    Historical ratings are aggregated only once, on the first run.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    stored_totals = store.publish(
        "stored_movie_totals",
        ops.compute_rating_totals(data.ratings, "movie_id"),
        FIRST_RUN,
    )
    table = store.table("movie_stats", MOVIE_STATS_SCHEMA, ["movie_id"])

    def compute_stats(totals: DataFrame) -> DataFrame:
        count = F.col("n_ratings") + F.col("n_new")
        mean = (F.col("rating_sum") + F.col("new_sum")) / count
        return totals.withColumns(
            {"n_ratings": count, "avg_rating": mean, "is_supported": count > more_than}
        )

    def upsert_stats(updated_totals: DataFrame, label: str) -> None:
        table.upsert(
            compute_stats(
                updated_totals.join(stored_totals, "movie_id", "left").fillna(0)
            ),
            label,
        )

    table.replace(
        compute_stats(
            stored_totals.withColumns({"n_new": F.lit(0), "new_sum": F.lit(0)})
        ),
        FIRST_RUN,
    )
    events = ops.clean_events(data.stream("rating_feed", files_per_batch))
    running_totals = ops.compute_rating_totals(events, "movie_id").toDF(
        "movie_id", "n_new", "new_sum"
    )
    run_stream(running_totals, upsert_stats, store, "movie-stats", poll_seconds)
    return table.read()


def stream_support_reached(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Record in ``newly_eligible`` the event at which a movie's rating count first exceeds ``more_than``.

    The only state is ``first_events``: the earliest events of each initially ineligible movie, up to the
    one that crosses the threshold. Out-of-order events are ranked with these and correct the result.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    counts = data.ratings.groupBy("movie_id").agg(F.count("*").alias("n_stored"))
    stored_counts = store.publish("stored_movie_counts", counts, FIRST_RUN)
    newly_eligible = store.table("newly_eligible", SUPPORT_SCHEMA, ["movie_id"])
    first_events = store.table(
        "first_events",
        f"{SUPPORT_SCHEMA}, list_position int",
        ["movie_id", "list_position"],
    )

    def upsert_eligibility(batch: DataFrame, label: str) -> None:
        with_counts = ops.join_lookup(batch, stored_counts, "movie_id", "left").fillna(
            0, ["n_stored"]
        )
        low_support = with_counts.filter(F.col("n_stored") <= more_than)
        existing = (
            first_events.read()
            .join(ops.distinct_movie_ids(low_support), "movie_id", "left_semi")
            .drop("list_position")
        )
        merged = low_support.unionByName(existing).distinct()
        running_count = F.col("n_stored") + F.col("list_position")
        ranked = ops.top_k_per_group(
            merged, ["movie_id"], ["reached_at", "event_id"], more_than + 1
        )
        earliest = materialize(ranked.filter(running_count <= more_than + 1))
        first_events.upsert(earliest, label)
        newly_eligible.upsert(earliest.filter(running_count == more_than + 1), label)

    events = ops.filter_complete_events(data.stream("rating_feed", files_per_batch))
    movie_events = events.select(
        "movie_id", "event_id", F.col("received_at").alias("reached_at")
    )
    run_stream(movie_events, upsert_eligibility, store, "support", poll_seconds)
    return newly_eligible.read()


JOBS = (
    stream_ingest_ratings,
    stream_upsert_ratings,
    stream_movie_rating_stats,
    stream_support_reached,
)
