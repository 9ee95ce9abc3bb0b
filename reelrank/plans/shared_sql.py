"""Common table expressions shared by the DuckDB reference queries.

The reference queries use the default settings and compute expected results by brute force. They are
used to validate job output on small tables and are never run by the jobs themselves.
"""

TITLES_CTE = "titles AS (SELECT movie_id, arg_max(title, row_key) AS title FROM movies GROUP BY movie_id)"

MOVIE_STATS_CTE = """movie_stats AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
)"""

ELIGIBLE_CTE = f"""{TITLES_CTE}, {MOVIE_STATS_CTE},
eligible AS (SELECT * FROM titles JOIN movie_stats USING (movie_id) WHERE n_ratings > 25)"""

CLEAN_EVENTS_CTE = """counted_events AS (
    SELECT DISTINCT *, coalesce(rated_at, received_at) AS effective_at
    FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""

PROFILES_CTE = """profiles AS (
    SELECT user_id, movie_id, rating::DOUBLE AS rating
    FROM new_user_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""

REQUESTED_USERS_CTE = """requested AS (SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL),
requested_raters AS (SELECT * FROM requested SEMI JOIN ratings USING (user_id))"""

SPLIT_CTE = """bucketed AS (
    SELECT *, ('0x' || md5(concat_ws(':', 0, user_id, movie_id))[:8])::BIGINT % 10 AS bucket FROM ratings
),
split AS (
    SELECT * EXCLUDE (bucket),
           CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'validation' ELSE 'test' END AS split_name
    FROM bucketed
)"""

RANKS_CTE = "ranks AS (SELECT unnest([4, 8, 12]) AS model_rank)"

DOT_PRODUCT_EXPR = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"


def predicted(table: str) -> str:
    """Build a subquery that returns each row of ``table`` once per model that can score it, with the prediction."""
    return f"""(
    SELECT r.*, u.model_rank, {DOT_PRODUCT_EXPR} AS prediction
    FROM {table} r
    JOIN user_factors u ON u.user_id = r.user_id
    JOIN movie_factors m ON m.movie_id = r.movie_id AND m.model_rank = u.model_rank
)"""


def build_all_predictions_sql(users: str, movies: str, ranks: str = "12") -> str:
    """Build a subquery that predicts a rating for every user-movie pair from ``users`` and ``movies``."""
    return f"""(
    SELECT model_rank, user_id, movie_id, {DOT_PRODUCT_EXPR} AS prediction
    FROM (SELECT * FROM user_factors SEMI JOIN {users} USING (user_id)) u
    JOIN (SELECT * FROM movie_factors SEMI JOIN {movies} USING (movie_id)) m USING (model_rank)
    WHERE model_rank IN ({ranks})
)"""


def build_top_five_sql(
    ranks: str = "12",
    users: str = "ratings",
    movies: str = "eligible",
    rated: str = "ratings",
) -> str:
    """Build a subquery that returns the top five movies per user and model rank, excluding pairs in ``rated``."""
    return f"""(
    SELECT *,
           row_number() OVER (PARTITION BY model_rank, user_id ORDER BY prediction DESC, movie_id)::INT AS list_position
    FROM {build_all_predictions_sql(users, movies, ranks)} ANTI JOIN {rated} USING (user_id, movie_id)
    QUALIFY list_position <= 5
)"""
