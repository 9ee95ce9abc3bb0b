"""Streaming jobs that evaluate the stored models against incoming ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import RANKS
from reelrank.functions.metrics import prediction_error
from reelrank.functions.times import utc_date
from reelrank.plans.models import select_stored_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.tables import Store
from reelrank.streaming.runner import run_stream

SCORED_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double, coverage string, prediction double"
DAILY_RMSE_SCHEMA = "rated_on date, model_rank int, n_events bigint, n_scored bigint, rmse double, squared_error double"


def stream_score_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each incoming rating to ``scored_events``, with its prediction or the reason it could not be scored."""
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    model = select_stored_model(data, rank)
    table = store.table("scored_events", SCORED_SCHEMA)

    def score_batch(batch: DataFrame, label: str) -> None:
        table.append(model.predict_all(batch), label)

    events = ops.clean_events(data.stream("rating_feed", files_per_batch))
    run_stream(
        events.select("event_id", *ops.RATING_COLUMNS),
        score_batch,
        store,
        "score",
        poll_seconds,
    )
    return table.read()


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranks: Sequence[int] = RANKS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each stored model's RMSE per UTC day in ``daily_rmse``.

    Each row stores its day's running totals, so late events update the correct day with no lateness cutoff.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    models = ops.ModelSet(*data.factors, ranks)
    table = store.table("daily_rmse", DAILY_RMSE_SCHEMA, ["rated_on", "model_rank"])
    sum_cols = ["n_events", "n_scored", "squared_error"]

    def upsert_daily_rmse(batch: DataFrame, label: str) -> None:
        daily_counts = batch.groupBy("rated_on").agg(F.count("*").alias("n_events"))
        daily_errors = (
            models.predict(batch)
            .groupBy(*table.key)
            .agg(
                F.count("*").alias("n_scored"),
                F.sum(prediction_error() * prediction_error()).alias("squared_error"),
            )
        )
        increments = (
            daily_counts.withColumn("model_rank", F.explode(F.lit(list(ranks))))
            .join(daily_errors, table.key, "left")
            .fillna(0)
        )
        existing = table.read().join(daily_counts, "rated_on", "left_semi").drop("rmse")
        totals = (
            increments.unionByName(existing)
            .groupBy(*table.key)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        table.upsert(
            totals.withColumn(
                "rmse", F.sqrt(F.try_divide("squared_error", "n_scored"))
            ),
            label,
        )

    events = ops.clean_events(data.stream("rating_feed", files_per_batch))
    dated_events = events.select(
        utc_date("effective_at").alias("rated_on"), *ops.RATING_COLUMNS
    )
    run_stream(dated_events, upsert_daily_rmse, store, "daily-rmse", poll_seconds)
    return table.read().drop("squared_error")


JOBS = (stream_score_ratings, stream_daily_rmse)
