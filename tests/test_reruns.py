"""Tests for batch jobs that persist tables: rejected records and idempotent reruns after a failure."""

import pytest

from reelrank.plans import (
    loading,
    loading_sql,
    preparing,
    recommending,
    recommending_sql,
)
from reelrank.sources.tables import Store
from tests.datasets import (
    add_parquet_file,
    make_edge_case_tables,
    make_file_lines,
    write_tables,
)
from tests.helpers import assert_same_rows, read_input, collect_sorted_rows, run_sql
from tests.statements import STATEMENTS


@pytest.mark.parametrize(
    "job, table, earlier_writes",
    [
        (loading.ingest_dataset, "movies", 0),
        (loading.reload_dataset, "movies", 1),
        (loading.append_delivered_ratings, "ratings", 1),
        (loading.merge_rating_feed, "current_ratings", 1),
        (loading.load_tags, "tags", 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reruns_are_idempotent(
    spark, awkward_dir, output_dir, fail_write, job, table, earlier_writes
):
    fail_write(table, skip=earlier_writes)
    with pytest.raises(OSError, match="stopped"):
        job(spark, awkward_dir, output_dir)
    for _ in range(2):
        assert_same_rows(
            job(spark, awkward_dir, output_dir), run_sql(awkward_dir, STATEMENTS[job])
        )


@pytest.mark.parametrize(
    "job",
    [loading.ingest_dataset, loading.reload_dataset],
    ids=lambda job: job.__name__,
)
def test_load_reports_rejected_folders_and_missing_files(
    spark, awkward_dir, output_dir, caplog, job
):
    job(spark, awkward_dir, output_dir)
    report_df = Store(spark, output_dir).read("load_report")
    assert_same_rows(
        report_df, run_sql(awkward_dir, loading_sql.VALIDATE_DELIVERIES_SQL)
    )
    assert "2 folders rejected, 4 files missing" in caplog.text


@pytest.mark.parametrize(
    "job, table, place, condition",
    [
        (
            loading.read_ratings_csv,
            "malformed_ratings",
            "line_number",
            "status = 'malformed'",
        ),
        (
            loading.append_delivered_ratings,
            "rejected_rating_lines",
            "byte_offset",
            "NOT ok",
        ),
    ],
    ids=["read", "append"],
)
def test_malformed_lines_are_quarantined(
    spark, awkward_dir, output_dir, job, table, place, condition
):
    job(spark, awkward_dir, output_dir)
    sql = f"SELECT folder, {place}, line_text FROM parsed WHERE file_name = 'ratings.csv' AND {condition}"
    assert_same_rows(
        Store(spark, output_dir).read(table),
        run_sql(awkward_dir, f"WITH {loading_sql.PARSED_CTE} {sql}"),
    )


def test_later_delivery_continues_row_key_sequence(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, ratings=[(7, 1, 1, 1.0)])
    add_parquet_file(
        data_dir, "csv_lines", make_file_lines("m", "ratings.csv", ["2,2,2", "x"])
    )
    loading.append_delivered_ratings(spark, data_dir, output_dir)
    add_parquet_file(
        data_dir, "csv_lines", make_file_lines("a", "ratings.csv", ["3,3,3", "3,3,3"])
    )
    loading.append_delivered_ratings(spark, data_dir, output_dir)
    stored_df = (
        Store(spark, output_dir).read("ratings").select("row_key", "user_id", "folder")
    )
    assert collect_sorted_rows(stored_df) == [
        (7, 1, None),
        (8, 2, "m"),
        (9, 3, "a"),
        (10, 3, "a"),
    ]


def test_job_can_write_tables_to_input_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=[(7, 1, 1, 1.0)],
        csv_lines=make_file_lines("a", "ratings.csv", ["2,2,2"]),
    )
    for _ in range(2):
        loading.append_delivered_ratings(spark, data_dir, data_dir)
        assert collect_sorted_rows(loading.scan_table(spark, data_dir)) == [
            (7, 1, 1, 1.0),
            (8, 2, 2, 2.0),
        ]


def test_feed_can_be_merged_incrementally(spark, awkward_dir, tmp_path, output_dir):
    tables = make_edge_case_tables()
    for batch in range(3):
        data_dir = write_tables(
            tmp_path / str(batch),
            **tables | {"rating_feed": tables["rating_feed"][batch::3]},
        )
        merged_df = loading.merge_rating_feed(spark, data_dir, output_dir)
    assert_same_rows(merged_df, run_sql(awkward_dir, loading_sql.MERGE_RATING_FEED_SQL))


def test_every_tag_record_is_loaded_or_rejected(spark, awkward_dir, output_dir):
    loaded_df = loading.load_tags(spark, awkward_dir, output_dir)
    rejected_df = Store(spark, output_dir).read("rejected_tags")
    assert loaded_df.count() + rejected_df.count() == len(
        make_edge_case_tables()["movie_tags"]
    )
    assert collect_sorted_rows(rejected_df.select("reason").distinct()) == [
        ("no_movie",),
        ("no_tag",),
        ("no_user",),
    ]


def test_incomplete_profile_row_count_is_logged(spark, awkward_dir, caplog):
    preparing.append_profile_ratings(spark, awkward_dir)
    n_incomplete = len(make_edge_case_tables()["new_user_ratings"]) - len(
        read_input(awkward_dir, "new_user_ratings")
    )
    assert f" {n_incomplete} profile rows were rejected" in caplog.text


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_refresh_updates_lists_and_rerun_is_noop(
    spark, request, output_dir, fail_write, tables
):
    data_dir = request.getfixturevalue(tables)
    fail_write("current_lists", skip=1)
    with pytest.raises(OSError, match="stopped"):
        recommending.refresh_recommendations(spark, data_dir, output_dir)

    for has_changes in (True, False):
        assert (
            recommending.refresh_recommendations(spark, data_dir, output_dir).isEmpty()
            != has_changes
        )
        lists_df = Store(spark, output_dir).read("current_lists")
        assert_same_rows(
            lists_df, run_sql(data_dir, recommending_sql.REFRESHED_LISTS_SQL)
        )
