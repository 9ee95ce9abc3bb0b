"""Tests for the command-line interface."""

import pytest

from reelrank import cli
from reelrank.jobs import JOBS
from tests.datasets import ground_truth_rating
from tests.helpers import collect_ranked_lists


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=" ".join)
def test_every_command_has_help(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: reelrank" in capsys.readouterr().out


def test_parses_job_specific_options():
    arguments = (
        "train_and_select in more --output-dir out --ranks [2,3] --split random".split()
    )
    options = cli.build_parser().parse_args(arguments)
    assert (options.data, options.ranks, options.split, options.table) == (
        ["in", "more"],
        [2, 3],
        "random",
        "ratings",
    )


def test_ingest_train_and_recommend_end_to_end(spark, tmp_path, output_dir, capsys):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    pairs = [
        (user, movie)
        for user in range(40)
        for movie in range(20)
        if (user + movie) % 10
    ]
    ratings = [
        "userId,movieId,rating",
        *(
            f"{user},{movie},{ground_truth_rating(user, movie)}"
            for user, movie in pairs
        ),
    ]
    (input_dir / "ratings.csv").write_text("\n".join(ratings))
    (input_dir / "movies.csv").write_text(
        "\n".join(f"{movie},Title {movie}" for movie in range(20))
    )

    cli.main(
        [
            "ingest_dataset",
            str(input_dir),
            "--output-dir",
            output_dir,
            "--header",
            "--strict",
        ]
    )
    cli.main(
        [
            "train_als",
            output_dir,
            "--output-dir",
            output_dir,
            "--rank",
            "3",
            "--iterations",
            "2",
        ]
    )
    assert "entity_id" in capsys.readouterr().out
    cli.main(
        ["recommend_for_all_users", output_dir, "--result", str(tmp_path / "lists")]
    )

    recommendations = collect_ranked_lists(spark.read.parquet(str(tmp_path / "lists")))
    unrated = {
        user: {movie for movie in range(20) if (user, movie) not in pairs}
        for user in range(40)
    }
    assert {
        user: set(dict(entries)) for user, entries in recommendations.items()
    } == unrated
