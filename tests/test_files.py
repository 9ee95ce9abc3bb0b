"""Tests for reading input folders from the filesystem. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from reelrank.errors import MalformedDeliveryError
from reelrank.plans import loading
from reelrank.sources import files
from reelrank.sources.dataset import SCHEMAS
from reelrank.sources.external import scan_table
from reelrank.sources.files import read_movies_file, read_ratings_file
from reelrank.sources.literals import create_literal_df
from reelrank.sources.tables import Store
from tests.helpers import (
    assert_same_rows,
    read_input,
    collect_sorted_rows,
    run_sql,
    write_files,
)
from tests.statements import STATEMENTS


@pytest.fixture(scope="module")
def delivered_folders(tmp_path_factory, sample_dir) -> str:
    lines = read_input(sample_dir, "csv_lines").sort_values("byte_offset")
    contents = {
        "/".join(path): "\n".join(rows.line_text) + "\n"
        for path, rows in lines.groupby(["folder", "file_name"])
    }
    return write_files(tmp_path_factory.mktemp("deliveries"), contents) + "/*"


@pytest.mark.parametrize(
    "job",
    [
        loading.ingest_dataset,
        loading.validate_deliveries,
        loading.read_ratings_csv,
        loading.read_movies_csv,
        loading.scan_by_suffix,
    ],
    ids=lambda job: job.__name__,
)
def test_files_with_many_input_splits_match_reference_sql(
    spark, configure, sample_dir, delivered_folders, job
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "100",
        }
    )
    assert_same_rows(
        job(spark, delivered_folders), run_sql(sample_dir, STATEMENTS[job])
    )


def test_line_order_is_preserved_across_splits_of_empty_lines(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [str(number % 10) if number % 9 == 8 else "" for number in range(150)]
    folder = write_files(tmp_path, {"sparse.csv": "\n".join(lines) + "\n"})
    assert [
        row[2:] for row in collect_sorted_rows(loading.scan_by_suffix(spark, folder))
    ] == list(enumerate(lines, start=1))


def test_append_is_idempotent_across_split_sizes(
    spark, configure, tmp_path, output_dir
):
    folder = write_files(
        tmp_path / "d",
        {"ratings.csv": "".join(f"{user},1,3.5\n" for user in range(40))},
    )
    store = Store(spark, str(tmp_path / "stored"))
    store.publish("ratings", create_literal_df(spark, [], SCHEMAS["ratings"]))
    for split_bytes in ("50", "130"):
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        appended = loading.append_delivered_ratings(
            spark, [folder, store.folder], output_dir
        )
        assert [row[:2] for row in collect_sorted_rows(appended)] == [
            (user + 1, user) for user in range(40)
        ]


@pytest.mark.parametrize(
    "suffix, expected",
    [
        (".csv", [".dot.csv", "_under.csv", "a b+c%20.csv", "ratings.csv"]),
        ("[1]*", ["odd[1]*"]),
        (".none", []),
    ],
)
def test_scan_matches_suffix_literally_and_includes_hidden_files(
    spark, tmp_path, suffix, expected
):
    names = [
        "ratings.csv",
        "a b+c%20.csv",
        "_under.csv",
        ".dot.csv",
        "x.CSV",
        "n_csv",
        "sub/n.csv",
        "odd[1]*",
        "odd1x",
    ]
    folder = write_files(tmp_path / "day 1", {name: f"{name}\r\nend" for name in names})
    lines = [
        ("day 1", name, number, text)
        for name in expected
        for number, text in ((1, name), (2, "end"))
    ]
    assert (
        collect_sorted_rows(loading.scan_by_suffix(spark, folder, suffix=suffix))
        == lines
    )


def test_scan_does_not_infer_partitions_from_folder_names(spark, tmp_path):
    write_files(
        tmp_path,
        {"day=1/a.csv": "top", "day=1/hour=2/b.csv": "nested", "plain/c.csv": "top"},
    )
    lines = loading.scan_by_suffix(spark, f"{tmp_path}/*")
    assert collect_sorted_rows(lines) == [
        ("day=1", "a.csv", 1, "top"),
        ("plain", "c.csv", 1, "top"),
    ]


def test_empty_folder_reports_both_files_missing(spark, tmp_path):
    report = loading.validate_deliveries(spark, write_files(tmp_path / "nothing", {}))
    assert [row[1:3] for row in collect_sorted_rows(report)] == [
        ("movies.csv", "missing"),
        ("ratings.csv", "missing"),
    ]


def test_folders_must_exist_and_have_distinct_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.validate_deliveries(spark, f"{tmp_path}/absent")
    write_files(
        tmp_path, {"east/day/ratings.csv": "1,1,1", "west/day/ratings.csv": "2,2,2"}
    )
    with pytest.raises(ValueError, match="repeat"):
        loading.validate_deliveries(spark, f"{tmp_path}/*/day")


def test_folder_with_header_row_is_rejected_unless_header_is_enabled(spark, tmp_path):
    contents = {
        "ratings.csv": "userId,movieId,rating\n1,2,3.5\n",
        "movies.csv": '2,"A, The"\n',
    }
    folder = write_files(tmp_path / "d", contents)
    assert collect_sorted_rows(loading.ingest_dataset(spark, folder)) == []
    assert collect_sorted_rows(
        loading.ingest_dataset(spark, folder, header=True, quoted=False)
    ) == [
        ("d", "movies", 1, None, 2, None, '"A'),
        ("d", "ratings", 1, 1, 2, 3.5, None),
    ]


@pytest.mark.parametrize(
    "movies, error, message",
    [
        ({"movies.csv": "1,A\n\n"}, MalformedDeliveryError, "Line 2 of d/movies.csv"),
        ({}, FileNotFoundError, "movies.csv"),
    ],
)
def test_strict_load_fails_before_any_write(
    spark, tmp_path, output_dir, movies, error, message
):
    folder = write_files(tmp_path / "d", {"ratings.csv": "1,1,1\n", **movies})
    with pytest.raises(error, match=message):
        loading.ingest_dataset(spark, folder, output_dir, strict=True)
    assert not Path(output_dir, "ratings").exists()


def test_redelivery_upserts_rows_unless_replace_is_enabled(spark, tmp_path, output_dir):
    def collect_stored_ratings() -> list[tuple]:
        return collect_sorted_rows(
            Store(spark, output_dir)
            .read("ratings")
            .select("folder", "row_key", "user_id")
        )

    write_files(
        tmp_path / "in", {"a/ratings.csv": "1,1,1\n2,1,1\n", "b/ratings.csv": "3,1,1\n"}
    )
    loading.ingest_dataset(spark, f"{tmp_path}/in/*", output_dir)
    redelivery_dir = write_files(tmp_path / "again" / "a", {"ratings.csv": "9,1,1\n"})
    loading.ingest_dataset(spark, redelivery_dir, output_dir)
    assert collect_stored_ratings() == [("a", 1, 9), ("a", 2, 2), ("b", 1, 3)]
    loading.ingest_dataset(spark, redelivery_dir, output_dir, replace=True)
    assert collect_stored_ratings() == [("a", 1, 9), ("b", 1, 3)]


def test_read_movies_csv_does_not_open_ratings_file(spark, tmp_path, monkeypatch):
    opened_paths, read_lines = [], files.read_lines
    monkeypatch.setattr(
        files,
        "read_lines",
        lambda spark, paths: opened_paths.extend(paths) or read_lines(spark, paths),
    )
    loading.read_movies_csv(
        spark, write_files(tmp_path, {"ratings.csv": "1,1,1", "movies.csv": "1,A"})
    )
    assert [Path(path).name for path in opened_paths] == ["movies.csv"]


def test_single_file_readers_parse_strictly(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "r.txt": "userId,movieId,rating\n1,10,4.0,99\n",
            "m.txt": '20,"Road, The",Drama\n',
        },
    )
    assert collect_sorted_rows(
        read_ratings_file(spark, f"{folder}/r.txt", header=True)
    ) == [(1, 10, 4.0)]
    assert collect_sorted_rows(read_movies_file(spark, f"{folder}/m.txt")) == [
        (20, "Road, The")
    ]
    assert collect_sorted_rows(
        read_movies_file(spark, f"{folder}/m.txt", quoted=False)
    ) == [(20, '"Road')]
    with pytest.raises(PySparkException, match="Malformed line in r.txt: userId"):
        read_ratings_file(spark, f"{folder}/r.txt").count()
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_ratings_file(spark, f"{folder}/absent.txt")


def test_scan_table_accepts_format_and_reader_options(spark, tmp_path):
    folder = write_files(tmp_path, {"movies.tsv": "movie_id\ttitle\n1\tA\n"})
    assert collect_sorted_rows(
        scan_table(spark, f"{folder}/movies.tsv", "csv", sep="\t", header="true")
    ) == [("1", "A")]
