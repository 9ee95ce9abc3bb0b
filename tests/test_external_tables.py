"""Tests for importing external tables and publishing named tables. The corrupt records are synthetic."""

import json

import pytest

from reelrank.errors import MissingModelError, TableDefinitionError
from reelrank.plans import loading, recommending, summaries
from reelrank.sources.dataset import Dataset
from reelrank.sources.external import TableSource
from reelrank.sources.tables import Store
from tests.datasets import make_file_lines, write_tables
from tests.helpers import collect_sorted_rows, write_files

FIELD_MAPPING = {"row_key": "key", "movie_id": "film.id"}
CSV_HEADER_OPTIONS = {"header": "true", "sep": ";"}


@pytest.mark.parametrize(
    ("format", "options"), [("csv", CSV_HEADER_OPTIONS), ("json", {}), ("orc", {})]
)
def test_import_is_lossless_and_idempotent(
    spark, tmp_path, output_dir, format, options
):
    titles = ["", " Padded ", 'Say "Hi"; Bo', "é é 北", "007"]
    ratings = [
        (2**63 - 1, -(2**63), 2**53 + 1, 0.1 + 0.2),
        (1, 1, 1, -1e-300),
        (2, 1, 1, 10.0),
    ]
    movies = [(key, 2**53 + 1, title) for key, title in enumerate(titles)]
    dataset = Dataset(
        spark, write_tables(tmp_path / "input", ratings=ratings, movies=movies)
    )
    sources = [
        TableSource(name, str(tmp_path / name), format, options, FIELD_MAPPING)
        for name in ("ratings", "movies")
    ]
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    for source in sources:
        dataset.table(source.table).withColumnsRenamed(FIELD_MAPPING).write.save(
            source.location, format, **options, **no_trim_options
        )
    for _ in range(2):
        loading.import_tables(spark, sources, output_dir)
    for name, rows in (("ratings", ratings), ("movies", movies)):
        assert collect_sorted_rows(Store(spark, output_dir).read(name)) == sorted(rows)


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ({"row_key": 1, "movie_id": 1}, "no field title"),
        (
            {"row_key": 1, "movie_id": 1.5, "title": "A"},
            "does not fit movies.movie_id: 1.5",
        ),
        (
            {"row_key": 2**63, "movie_id": 1, "title": "A"},
            "does not fit movies.row_key",
        ),
        (
            {"row_key": 1, "movie_id": 1, "title": None},
            "does not fit movies.title: null",
        ),
    ],
)
def test_schema_mismatch_fails_import_before_any_write(
    spark, tmp_path, awkward_dir, record, message
):
    source = TableSource(
        "movies",
        write_files(tmp_path / "movies", {"1.json": json.dumps(record)}),
        "json",
    )
    with pytest.raises(Exception, match=message):
        loading.import_tables(spark, [source, awkward_dir], str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_jobs_read_external_source_directly(spark, tmp_path):
    folder = write_files(
        tmp_path, {"r.txt": "key;user_id;film.id;rating\n1;5;7;2\n2;6;7;3.0\n"}
    )
    source = {
        "table": "ratings",
        "location": folder,
        "format": "csv",
        "options": CSV_HEADER_OPTIONS,
        "fields": FIELD_MAPPING,
    }
    assert collect_sorted_rows(
        summaries.movie_rating_stats(spark, json.dumps(source))
    ) == [(7, 2, 2.5)]
    scanned = loading.scan_table(
        spark, folder, format="csv", options=CSV_HEADER_OPTIONS, fields=FIELD_MAPPING
    )
    assert collect_sorted_rows(scanned) == [(1, 5, 7, 2.0), (2, 6, 7, 3.0)]


def test_named_tables_do_not_expose_partial_loads(spark, tmp_path, fail_write):
    lines = make_file_lines("a", "ratings.csv", ["9,9,5"]) + make_file_lines(
        "a", "movies.csv", ["9,New"]
    )
    ratings = [(1, 1, 1, 1.0), (2, 2, 1, 2.0)]
    movies = [(1, 1, "Old")]
    data_dir = write_tables(
        tmp_path / "input", ratings=ratings, movies=movies, csv_lines=lines
    )

    def publish() -> None:
        output_dir = str(tmp_path / "it's out")
        loading.publish_named_tables(
            spark,
            data_dir,
            output_dir,
            ratings_name="votes",
            movies_name="default.films",
        )

    def read_published_tables() -> list[list[tuple]]:
        return [
            collect_sorted_rows(spark.newSession().sql(f"SELECT * FROM {name}"))
            for name in ("votes", "films")
        ]

    fail_write("named_movies", skip=1)
    with pytest.raises(OSError, match="stopped"):
        publish()
    assert read_published_tables() == [ratings, movies]
    publish()
    assert read_published_tables() == [[(1, 9, 9, 5.0), ratings[1]], [(1, 9, "New")]]


def test_publish_does_not_overwrite_unrelated_table(spark, empty_dir):
    spark.range(1).write.saveAsTable("taken")
    with pytest.raises(TableDefinitionError, match="taken"):
        loading.publish_named_tables(spark, empty_dir, ratings_name="taken")
    assert spark.table("taken").count() == 1


def test_missing_model_rank_raises_error(spark, awkward_dir):
    with pytest.raises(MissingModelError, match="rank 5"):
        recommending.recommend_for_all_users(spark, awkward_dir, rank=5)
