"""Check that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from reelrank import operators as ops
from reelrank.errors import CheckpointMismatchError
from reelrank.plans import loading_sql, preparing_sql
from reelrank.sources.dataset import Dataset
from reelrank.sources.tables import Store
from reelrank.streaming import (
    ingestion,
    lookups,
    monitoring,
    retraining,
    runner,
    serving,
)
from tests import brute_force
from tests.datasets import (
    add_parquet_file,
    make_edge_case_tables,
    make_file_lines,
    timestamp_at_day,
    make_low_rank_tables,
    write_tables,
)
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    collect_ranked_lists,
    read_events,
    read_input,
    collect_sorted_rows,
    run_sql,
)
from tests.statements import STATEMENTS

STREAMING_TABLES = ("csv_lines", "rating_feed", "score_requests")


@pytest.fixture
def run_with_mishaps(spark, tmp_path, output_dir, fail_write):
    """Run a stream on three files of randomly ordered edge-case rows, injecting a failure in the second batch."""

    def run(job, table: str, earlier_writes: int = 1):
        tables = make_edge_case_tables()
        data_dir = str(tmp_path / "input")
        for name, rows in tables.items():
            random.Random(3).shuffle(rows)
            for chunk in (
                (rows[0::3], rows[1::3]) if name in STREAMING_TABLES else (rows,)
            ):
                add_parquet_file(data_dir, name, chunk)
        fail_write(table, skip=earlier_writes)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, data_dir, output_dir, files_per_batch=1)
        for name in STREAMING_TABLES:
            add_parquet_file(data_dir, name, tables[name][2::3])
        job(spark, data_dir, output_dir, files_per_batch=1)

        # Delete the last batch's commit file so Spark replays it even though its output is already written.
        for commit_file in Path(output_dir).glob("checkpoints/*/commits/*2*"):
            commit_file.unlink()
        return job(spark, data_dir, output_dir, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    "job, table, earlier_writes",
    [
        (ingestion.stream_ingest_ratings, "streamed_ratings", 1),
        (ingestion.stream_upsert_ratings, "latest_ratings", 1),
        (ingestion.stream_movie_rating_stats, "movie_stats", 2),
        (ingestion.stream_support_reached, "newly_eligible", 1),
        (monitoring.stream_score_ratings, "scored_events", 1),
        (monitoring.stream_daily_rmse, "daily_rmse", 1),
        (serving.stream_recommend_on_request, "answers", 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_writes_rows_exactly_once(
    run_with_mishaps, awkward_dir, job, table, earlier_writes
):
    expected = run_sql(awkward_dir, STATEMENTS[job])
    assert len(expected)
    assert_same_rows(run_with_mishaps(job, table, earlier_writes), expected)


def test_streamed_user_vectors_match_full_refit(run_with_mishaps, awkward_dir):
    movie_vectors = brute_force.load_stored_vectors(awkward_dir, "movie", 4)
    events_pdf = read_events(awkward_dir).loc[
        lambda pdf: pdf.movie_id.isin(list(movie_vectors))
    ]
    ratings_pdf = pd.concat([read_input(awkward_dir, "ratings"), events_pdf])
    eligible_pdf = ratings_pdf[
        ratings_pdf.user_id.isin(events_pdf.user_id)
        & ratings_pdf.movie_id.isin(list(movie_vectors))
    ]
    expected = [
        (user_id, (eligible_pdf.user_id == user_id).sum(), *map(pytest.approx, vector))
        for user_id, vector in brute_force.refit_factors(
            eligible_pdf, "user_id", movie_vectors
        ).items()
    ]
    assert (
        collect_sorted_rows(
            run_with_mishaps(serving.stream_user_vectors, "user_vectors")
        )
        == expected
    )


def test_malformed_lines_are_quarantined_exactly_once(
    spark, run_with_mishaps, awkward_dir, output_dir
):
    run_with_mishaps(ingestion.stream_ingest_ratings, "streamed_ratings")
    sql = "SELECT folder, byte_offset, line_text FROM parsed WHERE file_name = 'ratings.csv' AND NOT ok"
    rejected_df = Store(spark, output_dir).read("streamed_rejects")
    assert_same_rows(
        rejected_df, run_sql(awkward_dir, f"WITH {loading_sql.PARSED_CTE} {sql}")
    )


def test_stream_uses_rocksdb_state_store_and_restores_session(
    spark, awkward_dir, output_dir
):
    ingestion.stream_upsert_ratings(spark, awkward_dir, output_dir)
    assert (
        "RocksDBStateStoreProvider"
        in Path(output_dir, "checkpoints/upsert/offsets/0").read_text()
    )
    assert [spark.conf.get(key, None) for key in runner.STATE_STORE_CONF] == [
        None,
        None,
    ]
    assert spark.streams.active == []


def test_redelivered_events_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    events = make_edge_case_tables()["rating_feed"][:10]
    feed_df = Dataset(
        spark, write_tables(tmp_path, rating_feed=events + events[:1] * 5000)
    ).stream("rating_feed")
    writer = (
        ops.deduplicate_by_key(feed_df, "event_id")
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        10,
        1,
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "input", csv_lines=make_file_lines("a", "ratings.csv", ["1,1,1"])
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingestion.stream_ingest_ratings, spark, data_dir, output_dir, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_parquet_file(
                data_dir, "csv_lines", make_file_lines("b", "ratings.csv", ["2,2,2"])
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [
        ("a", 0, 1, 1, 1.0),
        ("b", 0, 2, 2, 2.0),
    ]


def test_existing_tables_without_checkpoint_raise_mismatch_error(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "input", csv_lines=make_file_lines("a", "ratings.csv", ["1,1,1"])
    )
    ingestion.stream_ingest_ratings(spark, data_dir, output_dir)
    add_parquet_file(
        data_dir, "csv_lines", make_file_lines("b", "ratings.csv", ["2,2,2"])
    )
    tables_only_dir = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(CheckpointMismatchError, match="streamed_ratings"):
        ingestion.stream_ingest_ratings(spark, data_dir, str(tables_only_dir))
    assert ingestion.stream_ingest_ratings(spark, data_dir, output_dir).count() == 2


@pytest.mark.parametrize("most_listed", [0, 100])
def test_batch_lookup_filters_ratings_by_user(
    spark, monkeypatch, awkward_dir, most_listed
):
    monkeypatch.setattr(lookups, "MAX_LISTED_USERS", most_listed)
    dataset = Dataset(spark, awkward_dir)
    filtered_df = lookups.BatchUsers(dataset.requested_users()).pick(dataset.ratings)
    assert_same_rows(filtered_df, run_sql(awkward_dir, preparing_sql.FILTER_USERS_SQL))


def test_sorted_copy_survives_restarts_and_enables_data_skipping(
    spark, configure, tmp_path, output_dir
):
    def get_sorted_copy():
        return lookups.materialize_sorted_by_user(
            spark.read.parquet(str(tmp_path / "input")),
            Store(spark, output_dir),
            "by_user",
        )

    spark.range(1_000_000).selectExpr("id % 1000 AS user_id", "id").write.parquet(
        str(tmp_path / "input")
    )
    assert get_sorted_copy().inputFiles() == get_sorted_copy().inputFiles()

    configure({"spark.sql.adaptive.enabled": "false"})
    filtered_df = lookups.BatchUsers(
        spark.range(1000).where("id < 6 OR id > 993").toDF("user_id")
    ).pick(get_sorted_copy())
    assert len(filtered_df.collect()) == 12_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000

    spark.range(1).selectExpr("id AS user_id", "id").write.mode("append").parquet(
        str(tmp_path / "input")
    )
    assert get_sorted_copy().count() == 1_000_001


def test_only_better_models_are_promoted_and_replay_is_deterministic(
    spark, tmp_path, output_dir, fail_write
):
    tables = make_low_rank_tables()
    stored_ratings = tables["ratings"][::7]
    # Corrupt February's ratings, except for the pairs held out for validation.
    feed_pdf = pd.DataFrame(
        [row[1:3] for row in tables["rating_feed"]], columns=["user_id", "movie_id"]
    )
    events = [
        (
            (*row[:3], -20.0, *row[4:])
            if row[5].month == 2 and bucket not in (6, 7)
            else row
        )
        for row, bucket in zip(
            tables["rating_feed"],
            brute_force.compute_hash_buckets(feed_pdf),
            strict=True,
        )
    ]
    events.append((-1, 1, 1, 1.0, None, timestamp_at_day(31)))
    requests = [
        *tables["score_requests"],
        (30, None, timestamp_at_day(40)),
        (31, 1, timestamp_at_day(25)),
    ]
    data_dir = write_tables(
        tmp_path / "input", ratings=stored_ratings, movies=tables["movies"]
    )

    def add_input_files(*months: int) -> None:
        add_parquet_file(
            data_dir, "rating_feed", [row for row in events if row[5].month in months]
        )
        add_parquet_file(
            data_dir,
            "score_requests",
            [row for row in requests if row[2].month <= max(months)],
        )

    add_input_files(1)
    january_responses = collect_sorted_rows(
        retraining.stream_retrain_and_serve(spark, data_dir, output_dir, more_than=5)
    )
    add_input_files(3)
    add_input_files(2)
    fail_write("model_log", skip=1)
    with pytest.raises(OSError, match="stopped"):
        retraining.stream_retrain_and_serve(
            spark, data_dir, output_dir, more_than=5, files_per_batch=1
        )
    responses_df = retraining.stream_retrain_and_serve(
        spark, data_dir, output_dir, more_than=5
    )

    replay_dir = str(tmp_path / "replay")
    model_log_df = retraining.stream_model_log(spark, data_dir, output_dir, more_than=5)
    assert_same_rows(
        model_log_df,
        retraining.stream_model_log(spark, data_dir, replay_dir, more_than=5),
    )
    assert_same_rows(responses_df, Store(spark, replay_dir).read("served_answers"))
    log = sorted(model_log_df.collect())
    assert [row.month_start for row in log] == [
        date(2024, month, 1) for month in (1, 2, 3)
    ]
    assert [(row.decision, row.model_month.month) for row in log] == [
        ("first", 1),
        ("switched", 2),
        ("kept", 2),
    ]
    assert (
        log[0].old_rmse is None
        and log[1].new_rmse < log[1].old_rmse
        and log[2].new_rmse > log[2].old_rmse
    )
    for row, day in zip(log, (0, 31, 60), strict=True):
        known_pairs = [
            record[1:3]
            for record in stored_ratings
            + [event for event in set(events) if event[5] <= timestamp_at_day(day)]
        ]
        n_held_out = np.isin(
            brute_force.compute_hash_buckets(
                pd.DataFrame(known_pairs, columns=feed_pdf.columns)
            ),
            (6, 7),
        ).sum()
        n_requests = sum(
            request[2].month == row.month_start.month for request in requests
        )
        assert (row.n_train, row.n_validation, row.n_requests) == (
            len(known_pairs) - n_held_out,
            n_held_out,
            n_requests,
        )

    responses_pdf = to_pandas(responses_df)
    ranked_lists = collect_ranked_lists(responses_df, "request_id")
    assert {
        request_id: len(entries) for request_id, entries in ranked_lists.items()
    } == dict.fromkeys([*range(30), 31], 5)
    assert (
        collect_sorted_rows(responses_df.where("model_version = 1"))
        == january_responses
    )
    assert (
        responses_pdf.model_version
        == np.minimum(responses_pdf.requested_at.dt.month, 2)
    ).all()
    assert set(responses_pdf[responses_pdf.user_id > 205].basis) == {"average"}
    assert set(responses_pdf[responses_pdf.user_id <= 200].basis) == {"model"}
    for response in responses_pdf.itertuples():
        prior_events = [row for row in events if row[5] <= response.requested_at]
        assert (response.user_id, response.movie_id) not in {
            row[1:3] for row in stored_ratings + prior_events
        }
    assert set(zip(responses_pdf.user_id, responses_pdf.movie_id, strict=True)) & {
        row[1:3] for row in events
    }


def test_requests_are_served_before_any_event_arrives(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_low_rank_tables() | {"rating_feed": []})
    responses_df = retraining.stream_retrain_and_serve(spark, data_dir)
    assert collect_sorted_rows(responses_df.groupBy("model_version").count()) == [
        (1, 150)
    ]
