"""DuckDB reference queries for the expected output of the prediction jobs."""

from reelrank.plans.shared_sql import (
    MOVIE_STATS_CTE,
    PROFILES_CTE,
    REQUESTED_USERS_CTE,
    TITLES_CTE,
    build_all_predictions_sql,
    predicted,
)

TOP_USERS_CTE = (
    "largest AS (SELECT DISTINCT user_id FROM ratings ORDER BY user_id DESC LIMIT 3)"
)

PREDICT_RATINGS_SQL = f"SELECT user_id, movie_id, prediction FROM {predicted('rating_feed')} WHERE model_rank = 12"

ATTACH_TITLES_SQL = f"WITH {TITLES_CTE} SELECT * FROM ({PREDICT_RATINGS_SQL}) JOIN titles USING (movie_id)"

ATTACH_RATING_COUNTS_SQL = f"""
WITH {MOVIE_STATS_CTE}
SELECT * EXCLUDE (avg_rating) FROM ({PREDICT_RATINGS_SQL}) JOIN movie_stats USING (movie_id)
"""

PREVIEW_PREDICTIONS_SQL = f"""
SELECT user_id, min(movie_id) AS movie_id, arg_min(prediction, movie_id) AS prediction,
       row_number() OVER (ORDER BY user_id) <= 3 AS in_first_three
FROM {predicted("ratings")}
WHERE model_rank = 12
GROUP BY user_id
"""

SCORE_EXISTING_USERS_SQL = f"""
WITH {REQUESTED_USERS_CTE}
SELECT user_id, movie_id, prediction
FROM {build_all_predictions_sql("requested_raters", "movies")} ANTI JOIN ratings USING (user_id, movie_id)
"""

TOP_PREDICTIONS_SQL = f"""
WITH {TITLES_CTE}
SELECT row_number() OVER (ORDER BY prediction DESC, movie_id, user_id)::INT AS list_position,
       user_id, movie_id, title, prediction
FROM ({SCORE_EXISTING_USERS_SQL}) JOIN titles USING (movie_id)
QUALIFY list_position <= 5
"""

SCORE_CATALOGUE_FOR_TOP_USERS_SQL = f"""
WITH {TOP_USERS_CTE}
SELECT user_id, movie_id, prediction, movie_id = min(movie_id) OVER (PARTITION BY user_id) AS is_preview
FROM {build_all_predictions_sql("largest", "movies")}
"""

UNRATED_PER_USER_SQL = f"""
WITH {REQUESTED_USERS_CTE}, {TITLES_CTE},
grid AS (SELECT user_id, unnest((SELECT list(movie_id) FROM titles)) AS movie_id FROM requested_raters)
SELECT * FROM grid JOIN titles USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
"""

UNRATED_FOR_PROFILE_SQL = f"""
WITH {PROFILES_CTE}
SELECT user_id, unnest((SELECT list(DISTINCT movie_id) FROM movies)) AS movie_id
FROM (SELECT user_id FROM profiles ORDER BY user_id DESC LIMIT 1)
EXCEPT SELECT user_id, movie_id FROM profiles
"""

USER_MOVIE_GRID_SQL = f"""
WITH {TOP_USERS_CTE}
SELECT user_id, unnest((SELECT list(DISTINCT movie_id) FROM movies)) AS movie_id FROM largest
"""
