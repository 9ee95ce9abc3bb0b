"""Small input tables for the tests. All rows are synthetic, including the deliberately malformed lines."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INSTANT = pa.timestamp("us", "UTC")
VECTOR = pa.list_(pa.float32())
TABLE_COLUMNS = {
    "csv_lines": {
        "folder": pa.string(),
        "file_name": pa.string(),
        "byte_offset": ID,
        "line_text": pa.string(),
    },
    "ratings": {"row_key": ID, "user_id": ID, "movie_id": ID, "rating": pa.float64()},
    "movies": {"row_key": ID, "movie_id": ID, "title": pa.string()},
    "user_factors": {"user_id": ID, "model_rank": pa.int32(), "features": VECTOR},
    "movie_factors": {"movie_id": ID, "model_rank": pa.int32(), "features": VECTOR},
    "new_user_ratings": {"user_id": ID, "movie_id": ID, "rating": pa.int32()},
    "score_requests": {"request_id": ID, "user_id": ID, "requested_at": INSTANT},
    "rating_feed": {
        "event_id": ID,
        "user_id": ID,
        "movie_id": ID,
        "rating": pa.float64(),
        "rated_at": INSTANT,
        "received_at": INSTANT,
    },
    "movie_tags": {
        "user_id": ID,
        "movie_id": ID,
        "tag": pa.string(),
        "tagged_at": pa.string(),
    },
}

GOOD_RATING_LINES = {
    "1,10,4.0": (1, 10, 4.0),
    "+2,0010,.5,1600000000,web": (2, 10, 0.5),
    "-3,20,  4. ,": (-3, 20, 4.0),
    "2147483647,-2147483648,-7.0": (2147483647, -2147483648, -7.0),
    "000000000000000000000004,30,+35E-1": (4, 30, 3.5),
    '5,30,2,"unclosed': (5, 30, 2.0),
    "6,40,1," + "x" * 50_000: (6, 40, 1.0),
}
BAD_RATING_LINES = [
    "",
    "userId,movieId,rating,timestamp",
    "1,10",
    "1,,4.0",
    "1,10,",
    "1.0,10,4.0",
    "1, 10,4.0",
    '"1","10","4.0"',
    "2147483648,10,4.0",
    "1,-2147483649,4.0",
    "١,10,4.0",
    "1,10,NaN",
    "1,10,Infinity",
    "1,10,1e999",
    "1,10,4.0d",
    "1,10,0x1p2",
    "1,10,.",
    "1,10,4e",
    "1,10,\t4.0",
    "1,10,4.0 ",
    "1;10;4.0",
    "1,10," + "9" * 50_000 + "x",
]
GOOD_MOVIE_LINES = {
    "10,Quiet Harbor (1995),Drama": (10, "Quiet Harbor (1995)", "Quiet Harbor (1995)"),
    '20,"Long Road, The (1994)",Drama': (20, "Long Road, The (1994)", '"Long Road'),
    '30,"The ""Big"" Day (2001)"': (
        30,
        'The "Big" Day (2001)',
        '"The ""Big"" Day (2001)"',
    ),
    "+040, Café 北 ,Romance": (40, " Café 北 ", " Café 北 "),
    "50,,Drama": (50, "", ""),
    '60,""': (60, "", '""'),
    '70,Say "Hi", Bo': (70, 'Say "Hi"', 'Say "Hi"'),
    '75,,"open': (75, "", ""),
    "77, ": (77, " ", " "),
    '80,"' + 'a""' * 20_000 + '"': (80, 'a"' * 20_000, '"' + 'a""' * 20_000 + '"'),
}
BAD_MOVIE_LINES = [
    "",
    "movieId,title,genres",
    "10",
    "10,",
    "10,,,",
    " 10,Padded",
    "2147483648,Too Large",
    '10,"',
    '10,"Unclosed, The,Drama',
    '10,"Closed" early,Drama',
    '10,"Escaped end"",Drama',
    '10,"Trailing"\u0085',
]

TAGS = [
    "Witty",
    " witty ",
    "WITTY",
    "slow  burn",
    "Slow burn",
    "ÉPIQUE",
    "épique",
    "épique",
    "\U0001f3ac",
    "～",
]
TAG_TIMES = [
    "0",
    "1600000000",
    "9999999999",
    "1600000000000",
    "-1",
    "+5",
    " 5",
    "2020-02-29 23:59:59",
    "2021-09-26 02:30:00",
    "2021-02-29 10:00:00",
    "2021-01-01 24:00:00",
    "2021-01-01 10:00:60",
    "2021-1-1 10:00:00",
    "2021-01-01T10:00:00",
    "0000-01-01 00:00:00",
    "soon",
    "",
    None,
]


def timestamp_at_day(days: float) -> datetime:
    """Return the timestamp ``days`` days after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def add_parquet_file(folder: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Atomically add one Parquet file to a table."""
    schema = pa.schema(TABLE_COLUMNS[table_name])
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each input table as two Parquet files. Omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        for file_index in range(2):
            add_parquet_file(
                folder, table_name, tables.get(table_name, [])[file_index::2]
            )
    return str(folder)


def add_row_keys(rows: list[tuple]) -> list[tuple]:
    """Prepend a sequential, 1-based row key to each row."""
    return [(key, *row) for key, row in enumerate(rows, start=1)]


def make_file_lines(
    folder: str, file_name: str, lines: list[str], stride: int = 100
) -> list[tuple]:
    """Build the ``csv_lines`` rows for one input file, with offsets ``stride`` bytes apart."""
    return [
        (folder, file_name, index * stride, line) for index, line in enumerate(lines)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, hot keys, zero vectors and ids far outside the 32-bit range."""
    rng = random.Random(7)
    users = [-(2**62), -5, *range(1, 70), 2**40, 2**63 - 1]
    movies = [-(2**45), -3, 0, *range(1, 40), 2**33, 2**62]
    stars = [half / 2 for half in range(1, 11)]

    ratings = [
        (user, movie, rng.choice(stars))
        for user in users
        for movie in movies
        if rng.random() < 0.38
    ]
    ratings += [(1, movie, 4.0) for movie in movies] + [
        (2, movie, 1.0) for movie in movies[4:]
    ]
    ratings += [
        (3, 5, rng.choice([-1.0, 2.25, 10.0])) for _ in range(len(ratings) // 2)
    ]
    ratings += [(900, 901, 3.0), (901, 901, 3.0), (901, 902, 3.0), (70, 903, 2.0)]
    rng.shuffle(ratings)

    catalogue = [(movie, f"Title {movie % 35}") for movie in movies if movie != 7]
    catalogue += [
        (1, "Renamed"),
        (2, ""),
        (3, ""),
        (800, "Unrated"),
        (800, "unrated"),
        (801, "Unrated"),
    ]

    def make_factor_rows(ids: list[int]) -> list[tuple]:
        rows = []
        for rank in (4, 8, 12):
            factors = {
                id_: [rng.randint(-6, 8) / 8 for _ in range(rank)]
                for id_ in ids
                if rng.random() < 0.9
            }
            shared = [rng.random() for _ in range(rank)]
            factors |= {
                1: [0.5] * rank,
                2: [0.25] * rank,
                9: [0.0] * rank,
                11: shared,
                12: shared,
                39: shared,
            }
            rows += [(id_, rank, vector) for id_, vector in factors.items()]
        return rows

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    events = [
        (
            5_000_000_000 + (index * 7919) % 1000,
            maybe_null(rng.choice([*users[:30], 500, 501])),
            maybe_null(rng.choice([*movies, 800, 800, 800, 800, 999])),
            maybe_null(rng.choice(stars)),
            maybe_null(timestamp_at_day(rng.randint(0, 12) / 4)),
            timestamp_at_day(rng.randint(0, 170) / 2),
        )
        for index in range(500)
    ]
    request_users = [*users[:30], 1, 2, 2, 70, 500, 700, None]
    requests = [
        (index, user, timestamp_at_day(index * 2))
        for index, user in enumerate(request_users)
    ]
    new_user_ratings = [
        (
            maybe_null(user),
            maybe_null(rng.choice([*movies, 999])),
            maybe_null(rng.randint(0, 6)),
        )
        for user in (600, 601, -602, 2**50, 4)
        for _ in range(12)
    ]
    tag_values = [*TAGS, "", "  ", None]
    tags = [
        (
            maybe_null(rng.choice(users[:9])),
            maybe_null(rng.choice([1, 2, 7, 800])),
            rng.choice(tag_values),
            tagged_at,
        )
        for tagged_at in TAG_TIMES * 15
    ]
    rating_lines = [
        f"{user},{movie},{rating}"
        for user, movie, rating in ratings
        if max(abs(user), abs(movie)) < 2**31
    ]
    lines = [
        *make_file_lines(
            "a", "ratings.csv", [*GOOD_RATING_LINES, *rating_lines], stride=4000
        ),
        *make_file_lines(
            "a",
            "movies.csv",
            [*GOOD_MOVIE_LINES, *(f"{movie},First {movie}" for movie in range(30))],
        ),
        *make_file_lines("a", "links.csv", ["never,checked", ""]),
        *make_file_lines("Z", "ratings.csv", rating_lines[:40], stride=2**45),
        *make_file_lines("é=%/", "movies.csv", ["5,Early", "5,Last"]),
        *make_file_lines(
            "bad ratings",
            "ratings.csv",
            [BAD_RATING_LINES[1], "1,1,1", *BAD_RATING_LINES],
        ),
        *make_file_lines("bad ratings", "movies.csv", ["movieId,title", "1,Fine"]),
        *make_file_lines("bad movies", "ratings.csv", ["1,1,1", "1,1,1"]),
        *make_file_lines("bad movies", "movies.csv", ["1,Fine", *BAD_MOVIE_LINES]),
    ]
    for unexpected_file in (
        "movies.CSV",
        "old/ratings.csv",
        "ratings.csv.bak",
        "_early.csv",
        ".csv",
        "notes_csv",
    ):
        lines += make_file_lines("strays", unexpected_file, ["1,2,3"])
    rng.shuffle(lines)

    return {
        "csv_lines": lines,
        "ratings": [(key * 3, *row) for key, *row in add_row_keys(ratings)],
        "movies": add_row_keys(catalogue),
        "user_factors": make_factor_rows([*users, 70, 700]),
        "movie_factors": make_factor_rows([*movies, 800, 999]),
        "new_user_ratings": [
            *new_user_ratings,
            *new_user_ratings[:5],
            (603, 1, 5),
            (604, 12345, 3),
        ],
        "score_requests": requests + requests[:6],
        "rating_feed": events + rng.sample(events, 80) + [events[0]] * 250,
        "movie_tags": tags + tags[:20],
    }


def ground_truth_rating(user: int, movie: int) -> float:
    """Return the noise-free rating from the rank-3 matrix used by :func:`make_low_rank_tables`."""
    return 1 + (user % 5) * (movie % 7) / 12 + (user % 3) * (movie % 4) / 4


def make_low_rank_tables() -> dict[str, list[tuple]]:
    """Build tables of noisy low-rank ratings: some historical, some in a three-month feed, the rest held out."""
    rng = random.Random(11)
    ratings, events, new_user_ratings = [], [], []
    for user in range(1, 221):
        for movie in range(1, 101):
            rating = ground_truth_rating(user, movie) + rng.uniform(-0.4, 0.4)
            split_value = rng.random()
            if user > 200 and split_value < 0.4:
                new_user_ratings.append((user, movie, round(rating)))
            elif user <= 200 and split_value < 0.65:
                ratings.append((user, movie, rating))
            elif user <= 205 and split_value > 0.75:
                events.append(
                    (
                        len(events),
                        user,
                        movie,
                        rating,
                        None,
                        timestamp_at_day(rng.uniform(0, 90)),
                    )
                )
    return {
        "ratings": add_row_keys(ratings),
        "movies": add_row_keys([(movie, f"Title {movie}") for movie in range(1, 101)]),
        "rating_feed": events + events[:50],
        "new_user_ratings": [*new_user_ratings, (1, 1, 5), (201, None, 3)],
        "score_requests": [
            (index, index * 9 % 230 + 1, timestamp_at_day(index * 3))
            for index in range(30)
        ],
    }
