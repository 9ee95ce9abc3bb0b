"""Tests for incremental loads into a store with existing deliveries. The malformed lines are synthetic."""

import pytest

from reelrank import operators as ops
from reelrank.plans import loading, preparing, training
from reelrank.sources.dataset import Dataset
from reelrank.sources.tables import Store
from tests.helpers import get_physical_plan, collect_sorted_rows, write_files


def read_stored_ratings(spark, output_dir):
    return (
        Store(spark, output_dir).read("ratings").select("folder", "row_key", "user_id")
    )


def count_written_rows(spark, output_dir) -> int:
    return spark.read.parquet(f"{output_dir}/ratings/data/*").count()


def test_latest_load_takes_precedence_and_read_plan_has_no_join_or_filter(
    spark, tmp_path, output_dir
):
    old_files = {
        "movies.csv": "1,A\n2,B\n7,Old title\n",
        "ratings.csv": "5,1,3\n5,7,1\n",
    }
    loading.ingest_dataset(spark, write_files(tmp_path / "z", old_files), output_dir)
    new_files = {"movies.csv": "7,New title\n", "ratings.csv": "5,7,4\n"}
    loading.ingest_dataset(spark, write_files(tmp_path / "b", new_files), output_dir)

    ratings = Dataset(spark, output_dir).ratings
    assert collect_sorted_rows(preparing.movie_titles(spark, output_dir))[-1] == (
        7,
        "New title",
    )
    assert collect_sorted_rows(ops.get_latest_stored_ratings(ratings)) == [
        (5, 1, 3.0),
        (5, 7, 4.0),
    ]
    assert [row[0] for row in collect_sorted_rows(ratings)] == [1, 2, 3]
    assert "Join" not in get_physical_plan(
        ratings
    ) and "Filter " not in get_physical_plan(ratings)
    assert [
        row[0]
        for row in collect_sorted_rows(Store(spark, output_dir).read("load_report"))
    ] == ["b", "b", "z", "z"]


@pytest.mark.parametrize(
    ("most_amended", "n_written"), [(1, 7), (0, 10)], ids=["amended", "rewritten"]
)
def test_redelivery_writes_only_changed_folder_within_amend_limit(
    spark, tmp_path, output_dir, monkeypatch, most_amended, n_written
):
    monkeypatch.setattr(loading, "MAX_AMENDED_FOLDERS", most_amended)
    for ratings_csv in ("1,1,1\n2,1,1\n", "9,1,1\n"):
        folder = write_files(
            tmp_path / "in",
            {"a'/ratings.csv": ratings_csv, "b/ratings.csv": "3,1,1\n" * 3},
        )
        loading.ingest_dataset(spark, f"{folder}/*", output_dir)
    stored_ratings = read_stored_ratings(spark, output_dir)
    assert collect_sorted_rows(stored_ratings) == [
        ("a'", 1, 9),
        ("a'", 2, 2),
        ("b", 1, 3),
        ("b", 2, 3),
        ("b", 3, 3),
    ]
    assert count_written_rows(spark, output_dir) == n_written
    assert "Join" not in get_physical_plan(stored_ratings)


def test_late_arriving_file_is_loaded_on_next_run(spark, tmp_path, output_dir):
    def make_ratings_csv(users: range) -> str:
        return "".join(
            f"{user},{movie},3\n"
            for user in users
            for movie in range(8)
            if movie != user % 8
        )

    movies_csv = "".join(f"{movie},Title\n" for movie in range(8))
    initial_files = {
        "a/movies.csv": movies_csv,
        "a/ratings.csv": make_ratings_csv(range(40)),
        "b/movies.csv": movies_csv,
    }
    for new_files, n_users in (
        (initial_files, 40),
        ({"b/ratings.csv": make_ratings_csv(range(40, 80))}, 80),
    ):
        recommendations = training.files_to_recommendations(
            spark, write_files(tmp_path / "in", new_files) + "/*", output_dir
        )
        assert ops.get_distinct_users(recommendations).count() == n_users
    store = Store(spark, output_dir)
    assert [row.status for row in store.read("load_report").collect()] == ["ok"] * 4
    assert (count_written_rows(spark, output_dir), store.read("movies").count()) == (
        80 * 7,
        16,
    )


def test_put_rows_upserts_by_key_and_preserves_unmatched_rows(
    spark, tmp_path, output_dir
):
    store_dir = str(tmp_path / "store")
    loading.ingest_dataset(
        spark, write_files(tmp_path / "old", {"ratings.csv": "1,1,1\n" * 4}), store_dir
    )
    delivery_dir = write_files(
        tmp_path / "new", {"ratings.csv": "7,1,1\nbroken\n8,1,1\n"}
    )
    table = loading.put_rows(spark, [delivery_dir, store_dir], output_dir)
    assert [row[:2] for row in collect_sorted_rows(table)] == [
        (1, 7),
        (2, 1),
        (3, 8),
        (4, 1),
    ]
