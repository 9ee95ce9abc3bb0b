"""Reference DuckDB queries for the evaluation jobs."""

from reelrank.plans.shared_sql import (
    CLEAN_EVENTS_CTE,
    ELIGIBLE_CTE,
    RANKS_CTE,
    SPLIT_CTE,
    predicted,
    build_top_five_sql,
)

RMSE_EXPR = "sqrt(avg((rating - prediction) ** 2))"

ACTUAL_VS_PREDICTED_SQL = (
    f"SELECT * EXCLUDE (model_rank) FROM {predicted('ratings')} WHERE model_rank = 12"
)

RMSE_SQL = (
    f"SELECT {RMSE_EXPR} AS rmse, count(*) AS n_scored FROM ({ACTUAL_VS_PREDICTED_SQL})"
)

MODEL_RMSE_SQL = f"""
WITH {RANKS_CTE},
weighted AS (SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS copies FROM ratings)
SELECT model_rank, count(prediction) AS n_scored, (SELECT count(*) FROM ratings) - n_scored AS n_unscored,
       {RMSE_EXPR} AS rmse, coalesce(sum(copies), 0)::BIGINT AS n_joined,
       sqrt(sum(copies * (rating - prediction) ** 2) / sum(copies)) AS joined_rmse
FROM ranks LEFT JOIN {predicted("weighted")} USING (model_rank)
GROUP BY model_rank
"""

BEST_RANK_SQL = f"""
WITH {SPLIT_CTE}
SELECT model_rank, count(*) AS n_scored, {RMSE_EXPR} AS rmse
FROM {predicted("split")}
WHERE split_name = 'validation'
GROUP BY model_rank
ORDER BY rmse, model_rank
LIMIT 1
"""

BEST_STORED_RANK_SQL = f"""
WITH {RANKS_CTE}, {CLEAN_EVENTS_CTE},
errors AS (
    SELECT model_rank, count(prediction) AS n_scored, {RMSE_EXPR} AS rmse
    FROM ranks LEFT JOIN {predicted("counted_events")} USING (model_rank)
    GROUP BY model_rank
)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, model_rank) = 1 AS is_best FROM errors
"""

RMSE_BY_SUPPORT_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
user_bands AS (SELECT user_id, if(count(*) > 25, 'high', 'low') AS band FROM ratings GROUP BY user_id),
movie_bands AS (SELECT movie_id, if(count(*) > 25, 'high', 'low') AS band FROM ratings GROUP BY movie_id),
scored AS (SELECT event_id, prediction FROM {predicted("counted_events")} WHERE model_rank = 12),
banded AS (
    SELECT coalesce(u.band, 'none') AS of_user, coalesce(m.band, 'none') AS of_movie, rating, prediction
    FROM counted_events
    LEFT JOIN scored USING (event_id)
    LEFT JOIN user_bands u USING (user_id)
    LEFT JOIN movie_bands m USING (movie_id)
)
SELECT coalesce(of_user, 'all') AS user_band, coalesce(of_movie, 'all') AS movie_band, count(*) AS n_events,
       count(prediction) AS n_scored, {RMSE_EXPR} AS rmse, avg(abs(rating - prediction)) AS mae
FROM banded
GROUP BY CUBE (of_user, of_movie)
HAVING count(*) > 0
"""

PREDICTION_CALIBRATION_SQL = f"""
SELECT model_rank, floor(prediction * 2)::BIGINT AS band, count(*) AS n_ratings,
       avg(prediction) AS avg_prediction, avg(rating) AS avg_rating, {RMSE_EXPR} AS rmse
FROM {predicted("ratings")}
GROUP BY ALL
"""

HOLDOUT_CTE = f"""{SPLIT_CTE},
train AS (SELECT * FROM split WHERE split_name = 'train'),
held_out AS (
    SELECT *, (SELECT avg(rating) FROM train) AS global_mean
    FROM split
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL) USING (movie_id)
    WHERE split_name <> 'train'
),
held_out_names AS (SELECT unnest(['validation', 'test']) AS split_name)"""

COLD_START_REPORT_SQL = f"""
WITH {HOLDOUT_CTE},
cells AS (SELECT *, unnest(['scored', 'cold_user', 'cold_movie', 'cold_both']) AS coverage FROM held_out_names),
covered AS (
    SELECT *, CASE WHEN user_mean IS NULL AND movie_mean IS NULL THEN 'cold_both'
                   WHEN user_mean IS NULL THEN 'cold_user'
                   WHEN movie_mean IS NULL THEN 'cold_movie'
                   ELSE 'scored' END AS coverage
    FROM held_out
)
SELECT split_name, coverage, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM cells LEFT JOIN covered USING (split_name, coverage)
GROUP BY ALL
"""

BASELINE_RMSE_SQL = f"""
WITH {HOLDOUT_CTE},
cells AS (SELECT unnest(['global_mean', 'user_mean', 'movie_mean']) AS predictor, * FROM held_out_names),
guesses(predictor, split_name, rating, prediction, fell_back) AS (
    SELECT 'global_mean', split_name, rating, global_mean, false FROM held_out
    UNION ALL SELECT 'user_mean', split_name, rating, coalesce(user_mean, global_mean), user_mean IS NULL FROM held_out
    UNION ALL
    SELECT 'movie_mean', split_name, rating, coalesce(movie_mean, global_mean), movie_mean IS NULL FROM held_out
)
SELECT predictor, split_name, count(rating) AS n_ratings, count(*) FILTER (fell_back) AS n_fallback, {RMSE_EXPR} AS rmse
FROM cells LEFT JOIN guesses USING (predictor, split_name)
GROUP BY ALL
"""

RANKING_QUALITY_SQL = f"""
WITH {RANKS_CTE}, {ELIGIBLE_CTE},
likes AS (
    SELECT user_id, movie_id FROM rating_feed WHERE rating >= 4 AND movie_id IS NOT NULL
    EXCEPT SELECT user_id, movie_id FROM ratings
),
likers AS (SELECT user_id, count(*) AS liked FROM likes SEMI JOIN ratings USING (user_id) GROUP BY ALL),
hits AS (SELECT * FROM {build_top_five_sql("4, 8, 12", users="likers")} SEMI JOIN likes USING (user_id, movie_id)),
per_user AS (
    SELECT model_rank, user_id, liked, count(movie_id) AS n_hits, coalesce(sum(1 / log2(list_position + 1)), 0) AS gain
    FROM user_factors JOIN likers USING (user_id) LEFT JOIN hits USING (model_rank, user_id)
    GROUP BY ALL
)
SELECT model_rank, count(user_id) AS n_users, coalesce(sum(n_hits), 0)::BIGINT AS n_hits,
       avg(n_hits / 5) AS precision_at_5, avg(n_hits / liked) AS recall_at_5,
       avg(gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(5, liked))])) AS ndcg_at_5
FROM ranks LEFT JOIN per_user USING (model_rank)
GROUP BY model_rank
"""

COMPARE_MODEL_RECOMMENDATIONS_SQL = f"""
WITH {ELIGIBLE_CTE},
lists AS (
    SELECT model_rank, user_id, list(movie_id ORDER BY list_position) AS picks FROM {build_top_five_sql("4, 8, 12")} GROUP BY ALL
)
SELECT a.model_rank AS rank_a, b.model_rank AS rank_b, len(list_intersect(a.picks, b.picks))::INT AS n_shared,
       count(*) AS n_users, count(*) FILTER (a.picks[1] = b.picks[1]) AS n_same_first
FROM lists a JOIN lists b ON a.user_id = b.user_id AND a.model_rank < b.model_rank
GROUP BY ALL
"""
