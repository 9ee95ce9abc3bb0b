"""DuckDB SQL equivalents of the monitoring streams' final output tables."""

from reelrank.plans.shared_sql import CLEAN_EVENTS_CTE, DOT_PRODUCT_EXPR

EVENTS_BY_MODEL_CTE = f"""{CLEAN_EVENTS_CTE},
events_by_model AS (
    SELECT e.*, u.features IS NOT NULL AS user_known, m.features IS NOT NULL AS movie_known, {DOT_PRODUCT_EXPR} AS prediction
    FROM (SELECT *, unnest([4, 8, 12]) AS model_rank FROM counted_events) e
    LEFT JOIN user_factors u USING (user_id, model_rank)
    LEFT JOIN movie_factors m USING (movie_id, model_rank)
)"""

STREAM_SCORE_RATINGS_SQL = f"""
WITH {EVENTS_BY_MODEL_CTE}
SELECT event_id, user_id, movie_id, rating,
       if(user_known, if(movie_known, 'scored', 'cold_movie'), if(movie_known, 'cold_user', 'cold_both')) AS coverage,
       prediction
FROM events_by_model
WHERE model_rank = 12
"""

STREAM_DAILY_RMSE_SQL = f"""
WITH {EVENTS_BY_MODEL_CTE}
SELECT timezone('UTC', effective_at)::DATE AS rated_on, model_rank, count(*) AS n_events,
       count(prediction) AS n_scored, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM events_by_model
GROUP BY ALL
"""
