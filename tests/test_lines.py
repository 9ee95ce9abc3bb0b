"""Tests for parsing input lines. The malformed lines are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions.lines import movie_record, rating_record
from reelrank.functions.times import parse_instant
from reelrank.sources.literals import create_literal_df
from tests.datasets import (
    BAD_MOVIE_LINES,
    BAD_RATING_LINES,
    GOOD_MOVIE_LINES,
    GOOD_RATING_LINES,
    TAG_TIMES,
)

IDS = st.integers(-(2**31), 2**31 - 1)
TITLES = st.text(st.sampled_from('," \\aé北\U0001f3ac '))


def collect_parsed_lines(session, lines, parser) -> dict:
    parsed = create_literal_df(
        session, [(line,) for line in lines], "text string"
    ).select("text", parser(F.col("text")))
    return dict(parsed.collect())


def test_parses_rating_lines(session):
    expected = GOOD_RATING_LINES | dict.fromkeys(BAD_RATING_LINES)
    assert collect_parsed_lines(session, expected, rating_record) == expected


def test_parses_movie_lines(session):
    expected = GOOD_MOVIE_LINES | dict.fromkeys(BAD_MOVIE_LINES)
    assert collect_parsed_lines(session, expected, movie_record) == expected


def test_title_ends_at_first_comma_when_quoting_is_disabled(session):
    expected = {
        line: (movie, truncated, truncated)
        for line, (movie, _, truncated) in GOOD_MOVIE_LINES.items()
    }
    expected |= {
        '10,"Unclosed, The': (10, '"Unclosed', '"Unclosed'),
        "10,,": None,
        "10": None,
    }
    assert (
        collect_parsed_lines(
            session, expected, lambda line: movie_record(line, quoted=False)
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(IDS, IDS, st.floats(allow_nan=False, allow_infinity=False)),
        min_size=30,
    )
)
def test_ratings_round_trip_through_csv(session, ratings):
    expected = {",".join(map(repr, rating)): rating for rating in ratings}
    assert collect_parsed_lines(session, expected, rating_record) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(IDS, TITLES), min_size=30))
def test_titles_round_trip_through_csv(session, movies):
    expected = {}
    for movie, title in movies:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([movie, title, "Drama"])
        expected[buffer.getvalue().removesuffix("\r\n")] = title
    assert (
        collect_parsed_lines(
            session, expected, lambda text: movie_record(text)["title"]
        )
        == expected
    )


def test_parses_tag_timestamps(session):
    expected = dict.fromkeys(TAG_TIMES) | {
        "0": 0,
        "1600000000": 1_600_000_000,
        "9999999999": 9_999_999_999,
        "2020-02-29 23:59:59": 1_583_020_799,
        "2021-09-26 02:30:00": 1_632_623_400,
    }
    assert (
        collect_parsed_lines(
            session, expected, lambda text: F.unix_seconds(parse_instant(text))
        )
        == expected
    )
