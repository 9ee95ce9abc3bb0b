"""DuckDB reference queries for the expected output of the recommendation jobs."""

from reelrank.plans.shared_sql import (
    CLEAN_EVENTS_CTE,
    ELIGIBLE_CTE,
    REQUESTED_USERS_CTE,
    build_all_predictions_sql,
    build_top_five_sql,
)

RECOMMEND_FOR_ALL_USERS_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT user_id, list_position, movie_id, title, n_ratings, prediction
FROM {build_top_five_sql()} JOIN eligible USING (movie_id)
"""

RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {ELIGIBLE_CTE}, {REQUESTED_USERS_CTE},
unknown_users AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM eligible)) AS movie_id
    FROM requested
    WHERE user_id NOT IN (SELECT user_id FROM user_factors WHERE model_rank = 12)
),
scores AS (
    SELECT user_id, movie_id, 'model' AS basis, prediction AS score FROM {build_all_predictions_sql("requested", "eligible")}
    UNION ALL SELECT user_id, movie_id, 'average', avg_rating FROM unknown_users JOIN eligible USING (movie_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS list_position,
       movie_id, title, basis, score
FROM scores JOIN titles USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY list_position <= 5
"""

RARE_MOVIES_BY_TAGS_SQL = """
WITH cleaned AS (
    SELECT DISTINCT user_id, movie_id, regexp_replace(trim(lower(tag), ' '), ' +', ' ', 'g') AS tag
    FROM movie_tags SEMI JOIN movies USING (movie_id)
),
votes AS (SELECT movie_id, tag, count(*) AS n_users FROM cleaned WHERE user_id IS NOT NULL AND tag <> '' GROUP BY ALL),
profiles AS (
    SELECT movie_id, tag, n_users / sqrt(sum(n_users * n_users) OVER (PARTITION BY movie_id)) AS weight FROM votes
),
rare AS (FROM profiles WHERE movie_id NOT IN (SELECT movie_id FROM ratings GROUP BY ALL HAVING count(*) > 25)),
cosines AS (
    SELECT profiles.movie_id AS liked_id, rare.movie_id, sum(profiles.weight * rare.weight) AS cosine
    FROM profiles JOIN rare USING (tag)
    GROUP BY ALL
),
liked AS (SELECT DISTINCT user_id, movie_id AS liked_id FROM ratings WHERE rating >= 4),
scores AS (SELECT user_id, movie_id, sum(cosine) AS score FROM liked JOIN cosines USING (liked_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS list_position,
       movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY list_position <= 5
"""

REFRESHED_CTE = f"""{ELIGIBLE_CTE}, {CLEAN_EVENTS_CTE},
all_ratings AS (SELECT user_id, movie_id FROM ratings UNION ALL SELECT user_id, movie_id FROM counted_events),
now_eligible AS (SELECT movie_id FROM all_ratings SEMI JOIN movies USING (movie_id) GROUP BY ALL HAVING count(*) > 25),
refreshed AS {build_top_five_sql(movies="now_eligible", rated="all_ratings")}"""

REFRESHED_LISTS_SQL = f"WITH {REFRESHED_CTE} SELECT user_id, list_position, movie_id, prediction FROM refreshed"

REFRESH_RECOMMENDATIONS_SQL = f"""
WITH {REFRESHED_CTE}
SELECT user_id, list_position, earlier.movie_id AS old_movie_id, refreshed.movie_id AS new_movie_id,
       refreshed.prediction AS new_prediction
FROM {build_top_five_sql()} earlier FULL JOIN refreshed USING (user_id, list_position)
WHERE earlier.movie_id IS DISTINCT FROM refreshed.movie_id
"""

AUDIENCE_FOR_MOVIES_SQL = f"""
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY prediction DESC, user_id)::INT AS list_position,
       user_id, prediction
FROM {build_all_predictions_sql("ratings", "movies")} ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY list_position <= 5
"""

NON_ZERO_VECTORS_CTE = """vectors AS (
    SELECT movie_id, features::DOUBLE[] AS vector
    FROM movie_factors SEMI JOIN movies USING (movie_id)
    WHERE model_rank = 12 AND list_dot_product(vector, vector) > 0
)"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {ELIGIBLE_CTE}, {NON_ZERO_VECTORS_CTE},
lists AS {build_top_five_sql()},
liked AS (
    SELECT DISTINCT user_id, movie_id AS because_movie_id, vector AS liked_vector
    FROM ratings JOIN vectors USING (movie_id)
    WHERE rating >= 4
),
reasons AS (
    SELECT user_id, list_position, because_movie_id, list_cosine_similarity(vector, liked_vector) AS similarity
    FROM lists JOIN vectors USING (movie_id) JOIN liked USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, list_position ORDER BY round(similarity, 9) DESC, because_movie_id
    ) = 1
)
SELECT user_id, list_position, movie_id, because_movie_id, similarity
FROM lists LEFT JOIN reasons USING (user_id, list_position)
"""

RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {ELIGIBLE_CTE}, lists AS {build_top_five_sql()}
SELECT movie_id, coalesce(any_value(n_ratings), 0) AS n_ratings, count(user_id) AS n_lists,
       count(*) FILTER (list_position = 1) AS n_first,
       count(user_id) / (SELECT nullif(count(DISTINCT user_id), 0) FROM lists) AS list_share
FROM titles LEFT JOIN movie_stats USING (movie_id) LEFT JOIN lists USING (movie_id)
GROUP BY movie_id
"""
