"""DuckDB SQL equivalents of the ingestion streams' final output tables."""

from reelrank.plans.loading_sql import PARSED_CTE
from reelrank.plans.shared_sql import CLEAN_EVENTS_CTE, MOVIE_STATS_CTE

STREAM_INGEST_RATINGS_SQL = f"""
WITH {PARSED_CTE}
SELECT folder, byte_offset, user_id, movie_id, rating FROM parsed WHERE file_name = 'ratings.csv' AND ok
"""

STREAM_UPSERT_RATINGS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT user_id, movie_id, rating, event_id, effective_at
FROM counted_events
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY effective_at DESC, event_id DESC) = 1
"""

STREAM_MOVIE_RATING_STATS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT movie_id, count(event_id) AS n_new, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) > 25 AS is_supported
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM counted_events)
GROUP BY movie_id
"""

STREAM_SUPPORT_REACHED_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {MOVIE_STATS_CTE}
SELECT movie_id, coalesce(n_ratings, 0) AS n_stored, event_id, received_at AS reached_at
FROM counted_events LEFT JOIN movie_stats USING (movie_id)
QUALIFY n_stored + row_number() OVER (PARTITION BY movie_id ORDER BY received_at, event_id) = 26
"""
