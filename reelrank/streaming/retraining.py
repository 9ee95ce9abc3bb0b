"""Streaming job that retrains on incoming ratings and serves requests with the best model so far."""

import logging
from dataclasses import replace
from datetime import date, datetime, time, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import TOP_K, RETRAIN_RANK, MIN_SUPPORT_THRESHOLD
from reelrank.functions.metrics import root_mean_squared_error
from reelrank.functions.times import period_start, utc_date
from reelrank.plans.models import save_model, load_saved_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.tables import Store
from reelrank.streaming.lookups import BatchUsers, materialize_sorted_by_user
from reelrank.streaming.runner import run_stream

log = logging.getLogger(__name__)

FIRST = "first"
SWITCHED = "switched"
KEPT = "kept"

# Sentinel arrival time, in microseconds, for ratings stored before the stream started.
MIN_TIMESTAMP = -(2**63)

# Requests that match on these columns get the same recommendations.
SERVING_CONTEXT_COLUMNS = ["user_id", "known_until", "model_version"]

ARRIVAL_SCHEMA = (
    "batch int, user_id bigint, movie_id bigint, rating double, received_at timestamp, "
    "request_id bigint, requested_at timestamp"
)
DECISION_SCHEMA = (
    "model_version int, period_start date, n_train bigint, n_validation bigint, new_rmse double, old_rmse double, "
    "decision string, model_period date"
)
RESPONSE_SCHEMA = (
    "request_id bigint, list_position int, user_id bigint, requested_at timestamp, model_version int, "
    "movie_id bigint, title string, basis string, prediction double"
)


class PromotionDecision(NamedTuple):
    """Whether the model trained at ``period_start`` was promoted. ``model_period`` is the serving model's period."""

    model_version: int
    period_start: date
    n_train: int
    n_validation: int
    new_rmse: float | None
    old_rmse: float | None
    decision: str
    model_period: date


class ModelService:
    """Ingests rating events and requests, and processes them according to their own timestamps.

    All state is persisted in tables, so the service can be restarted at any point.
    """

    def __init__(
        self,
        data: Dataset,
        output_dir: str | None,
        interval: str,
        rank: int,
        k: int,
        more_than: int,
    ):
        self._data = data
        self._store = Store(data.spark, output_dir)
        self._resumable = output_dir is not None
        self._interval = interval
        self._rank = rank
        self._k = k
        self._more_than = more_than
        self._arrivals = self._store.table("arrivals", ARRIVAL_SCHEMA)
        self._log = self._store.table("model_log", DECISION_SCHEMA)
        self._decisions = sorted(
            PromotionDecision(*row) for row in self._log.read().collect()
        )
        self.answers = self._store.table("served_answers", RESPONSE_SCHEMA)

    def run(self, files_per_batch: int | None, poll_seconds: int | None) -> None:
        """Stream both inputs. A backlog is fully ingested before processing, so its batch boundaries have no effect."""
        feed, requests = (
            self._data.stream(name, files_per_batch)
            for name in ("rating_feed", "score_requests")
        )
        events = ops.clean_events(feed).select(*ops.RATING_COLUMNS, "received_at")
        arrivals = events.unionByName(
            ops.deduplicate_by_key(requests, "request_id"), allowMissingColumns=True
        )
        stored_pairs = ops.select_rating_pairs(self._data.ratings)
        if self._resumable or poll_seconds is not None:
            stored_pairs = materialize_sorted_by_user(
                stored_pairs.distinct(), self._store, "pairs_by_user"
            )

        def ingest_batch(batch: DataFrame, label: str) -> None:
            numbered_batch = batch.withColumn(
                "batch", F.lit(len(self._arrivals.commits) + 1)
            )
            self._arrivals.append(
                numbered_batch.sortWithinPartitions("request_id", "user_id"), label
            )
            if poll_seconds is not None:
                self._settle(stored_pairs)

        run_stream(arrivals, ingest_batch, self._store, "retrain", poll_seconds)
        with scratch_scope(self._data.spark):
            self._settle(stored_pairs)

    def decisions(self) -> DataFrame:
        """Return the promotion log with the request count for each period."""
        requests = self._arrivals.read().filter("request_id IS NOT NULL")
        request_counts = requests.groupBy(
            period_start("requested_at", self._interval).alias("period_start")
        ).count()
        log_with_counts = self._log.read().join(request_counts, "period_start", "left")
        return log_with_counts.select(
            *PromotionDecision._fields, F.zeroifnull("count").alias("n_requests")
        )

    @property
    def _events(self) -> DataFrame:
        return (
            self._arrivals.read()
            .filter("received_at IS NOT NULL")
            .select(*ops.RATING_COLUMNS, "received_at")
        )

    @property
    def _promoted(self) -> list[PromotionDecision]:
        return [decision for decision in self._decisions if decision.decision != KEPT]

    def _model_store(self, version: int) -> Store:
        return Store(self._store.spark, f"{self._store.folder}/models/{version}")

    def _settle(self, stored_pairs: DataFrame) -> None:
        """Retrain for any new periods and serve pending requests. Response commits are labelled by batch number."""
        last_processed_batch = max(
            (int(commit.label) for commit in self.answers.commits if commit.label),
            default=0,
        )
        if last_processed_batch == len(self._arrivals.commits):
            return
        pending = self._arrivals.read().filter(F.col("batch") > last_processed_batch)
        timestamps = pending.select(
            F.coalesce("received_at", "requested_at").alias("at")
        )
        period_starts = sorted(
            start
            for (start,) in timestamps.select(period_start("at", self._interval))
            .distinct()
            .collect()
        )
        self._retrain(
            [
                start
                for start in period_starts
                if not self._decisions or start > self._decisions[-1].period_start
            ]
        )
        requests = pending.select("request_id", "user_id", "requested_at").dropna()
        responses = (
            self.answers.read().limit(0)
            if requests.isEmpty()
            else self._answer(requests, stored_pairs)
        )
        self.answers.append(responses, str(len(self._arrivals.commits)))

    def _retrain(self, period_starts: list[date]) -> None:
        if not period_starts:
            return
        all_ratings = self._events.unionByName(
            ops.as_ratings(self._data.ratings), allowMissingColumns=True
        )
        # The validation split is held out of every training run, so any two models can be compared on it.
        train, validation, test = ops.split_ratings(all_ratings, stored=True)
        train = train.unionByName(test)
        split_sizes = [
            split.agg(
                *(F.count_if(_is_available_at(start)) for start in period_starts)
            ).first()
            for split in (train, validation)
        ]
        # Make the training cutoff inclusive of events received exactly at the period start.
        events = train.dropna().withColumn(
            "received_at", F.expr("received_at - INTERVAL 1 MICROSECOND")
        )
        candidates = ops.train_as_of(
            train.filter("received_at IS NULL"), events, period_starts, self._rank
        )
        for start, candidate, *counts in zip(
            period_starts, candidates, *split_sizes, strict=True
        ):
            version = len(self._decisions) + 1
            # Save all serving artifacts before recording the model in the log.
            store = self._model_store(version)
            candidate = save_model(
                replace(
                    candidate, users=candidate.users.sortWithinPartitions("user_id")
                ),
                store,
            )
            decision = PromotionDecision(
                version, start, *counts, *self._judge(start, candidate, validation)
            )
            if decision.decision != KEPT:
                available_ratings = all_ratings.filter(_is_available_at(start))
                store.publish(
                    "eligible_movies",
                    ops.eligible_movies(
                        available_ratings, self._data.movies, self._more_than
                    ),
                )
            self._log.append(
                create_literal_df(self._store.spark, [decision], DECISION_SCHEMA)
            )
            self._decisions.append(decision)
            log.info("%s", decision)

    def _judge(
        self, start: date, candidate: ops.FactorModel, validation: DataFrame
    ) -> tuple:
        """Compare the candidate with the serving model on the validation ratings that both can score."""
        validation = validation.filter(_is_available_at(start))
        if not self._promoted:
            return (
                ops.rmse(candidate.predict(validation)).first().rmse,
                None,
                FIRST,
                start,
            )
        last_promotion = self._promoted[-1]
        serving_predictions = load_saved_model(
            self._model_store(last_promotion.model_version), self._rank
        ).predict(validation)
        predictions = candidate.predict(
            serving_predictions.withColumnRenamed("prediction", "served")
        )
        new_rmse, old_rmse = predictions.agg(
            root_mean_squared_error(), root_mean_squared_error(F.col("served"))
        ).first()
        if ops.argmin_finite([old_rmse, new_rmse]) == 1:
            return new_rmse, old_rmse, SWITCHED, start
        return new_rmse, old_rmse, KEPT, last_promotion.period_start

    def _answer(self, requests: DataFrame, stored_pairs: DataFrame) -> DataFrame:
        """Serve each request with the model active on its date, excluding movies the user had rated by request time."""
        batch_users = BatchUsers(ops.get_distinct_users(requests))
        streamed_pairs = self._events.select(
            *ops.RATING_KEY_COLUMNS, F.unix_micros("received_at").alias("since")
        )
        history = batch_users.pick(
            streamed_pairs.unionByName(
                stored_pairs.withColumn("since", F.lit(MIN_TIMESTAMP))
            )
        )
        history = materialize(
            history.groupBy(*ops.RATING_KEY_COLUMNS).agg(F.min("since").alias("since"))
        )
        change_times = history.groupBy("user_id").agg(
            F.collect_set("since").alias("changes")
        )
        last_change_time = F.array_max(
            F.filter("changes", lambda ts: ts <= F.unix_micros("requested_at"))
        )

        first_promotion, *later_promotions = self._promoted
        version_cases = [
            F.when(utc_date("requested_at") >= p.period_start, p.model_version)
            for p in reversed(later_promotions)
        ]
        routed_requests = materialize(
            ops.join_lookup(requests, change_times, "user_id", "left").select(
                *requests.columns,
                F.coalesce(last_change_time, F.lit(MIN_TIMESTAMP)).alias("known_until"),
                F.coalesce(*version_cases, F.lit(first_promotion.model_version)).alias(
                    "model_version"
                ),
            )
        )
        contexts = materialize(
            routed_requests.select(*SERVING_CONTEXT_COLUMNS)
            .distinct()
            .withColumn("id", F.monotonically_increasing_id())
        )
        versions = [
            row.model_version
            for row in contexts.select("model_version").distinct().collect()
        ]
        recommendations = reduce(
            DataFrame.unionByName,
            (self._lists(v, contexts, history, batch_users) for v in versions),
        )
        return ops.join_lookup(
            routed_requests,
            materialize(contexts.join(recommendations, "id")),
            SERVING_CONTEXT_COLUMNS,
        )

    def _lists(
        self,
        version: int,
        contexts: DataFrame,
        history: DataFrame,
        batch_users: BatchUsers,
    ) -> DataFrame:
        """Generate recommendations for one model version, treating each serving context as a separate user."""
        store = self._model_store(version)
        version_contexts = contexts.filter(F.col("model_version") == version)
        model = load_saved_model(store, self._rank)
        eligible = store.read("eligible_movies")
        surrogate_user_id = F.col("id").alias("user_id")
        model = replace(
            model,
            users=version_contexts.join(
                batch_users.pick(model.users), "user_id"
            ).select(surrogate_user_id, "features"),
        )
        rated_pairs = (
            version_contexts.join(history, "user_id")
            .filter("since <= known_until")
            .select(surrogate_user_id, "movie_id")
        )
        recommendations = ops.recommend_with_fallback(
            model,
            version_contexts.select(surrogate_user_id),
            rated_pairs,
            eligible,
            self._k,
        )
        return ops.attach_titles(recommendations, eligible).withColumnRenamed(
            "user_id", "id"
        )


def stream_retrain_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str = "month",
    rank: int = RETRAIN_RANK,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Retrain once per interval on streaming ratings, promote only better models, and serve each request once.

    The first event or request of a UTC ``interval`` triggers training on the data received by its start.
    The candidate is promoted only if its validation RMSE is lower than the serving model's. Decisions
    are recorded in ``model_log``, models are saved under ``models/``, and ``served_answers`` records the
    model version of each response. Recommendations exclude only the movies that the user had rated as
    of the request time, so a replay reproduces the live responses. Cold-start users get the movies with
    the highest mean ratings. Late-arriving data does not change earlier decisions or responses.
    """
    service = ModelService(
        Dataset(spark, data_dir), output_dir, interval, rank, k, more_than
    )
    service.run(files_per_batch, poll_seconds)
    return service.answers.read()


def stream_model_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = RETRAIN_RANK,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run ``stream_retrain_and_serve`` by month and return each month's serving model and validation RMSEs."""
    service = ModelService(
        Dataset(spark, data_dir), output_dir, "month", rank, k, more_than
    )
    service.run(files_per_batch, poll_seconds=None)
    column_renames = {"period_start": "month_start", "model_period": "model_month"}
    return service.decisions().drop("model_version").withColumnsRenamed(column_renames)


def _is_available_at(cutoff_date: date) -> Column:
    """Return a predicate matching historical ratings and those received by 00:00 UTC on ``cutoff_date``."""
    return F.col("received_at").isNull() | (
        F.col("received_at") <= datetime.combine(cutoff_date, time(), timezone.utc)
    )


JOBS = (stream_retrain_and_serve, stream_model_log)
