"""DuckDB reference queries for the expected output of the data preparation jobs."""

from reelrank.plans.shared_sql import (
    CLEAN_EVENTS_CTE,
    PROFILES_CTE,
    SPLIT_CTE,
    TITLES_CTE,
)

AS_RATINGS_SQL = "SELECT user_id, movie_id, rating FROM ratings"

PROFILE_RATINGS_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

APPEND_PROFILE_RATINGS_SQL = f"""
WITH {PROFILES_CTE}
SELECT user_id, movie_id, rating, 'stored' AS origin FROM ratings
UNION ALL SELECT *, 'profile' FROM profiles
"""

APPEND_RATINGS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_id, movie_id, rating FROM ratings
UNION ALL SELECT user_id, movie_id, rating FROM counted_events
"""

SPLIT_RATINGS_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split"

FILTER_USERS_SQL = "SELECT * FROM ratings SEMI JOIN score_requests USING (user_id)"

MOVIE_TITLES_SQL = f"WITH {TITLES_CTE} SELECT * FROM titles"

MOVIE_IDS_SQL = f"""
WITH {PROFILES_CTE}
SELECT movie_id, 'catalogue' AS origin FROM movies
UNION ALL SELECT movie_id, 'profile' FROM profiles
"""

USER_IDS_SQL = "SELECT user_id FROM ratings"

RATING_PAIRS_SQL = "SELECT user_id, movie_id FROM ratings"
