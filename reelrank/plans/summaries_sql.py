"""DuckDB reference queries for the expected output of the summary jobs."""

from reelrank.plans.shared_sql import ELIGIBLE_CTE, MOVIE_STATS_CTE, TITLES_CTE

MOVIE_RATING_STATS_SQL = f"WITH {MOVIE_STATS_CTE} SELECT * FROM movie_stats"

FILTER_MIN_SUPPORT_SQL = (
    f"WITH {MOVIE_STATS_CTE} SELECT * FROM movie_stats WHERE n_ratings > 25"
)

TOP_RATED_MOVIES_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_id)::INT AS list_position FROM eligible
"""

RATED_MOVIES_PER_USER_SQL = "SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids FROM ratings GROUP BY ALL"

RATING_HISTORIES_SQL = """
SELECT user_id, list({'movie_id': movie_id, 'times': times} ORDER BY movie_id) AS history
FROM (SELECT user_id, movie_id, count(*) AS times FROM ratings GROUP BY ALL)
GROUP BY user_id
"""

USER_RATING_STATS_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT r.movie_id) AS n_movies,
       (SELECT count(*) FROM titles) - count(DISTINCT t.movie_id) AS n_unseen,
       (SELECT count(*) FROM eligible) - count(DISTINCT e.movie_id) AS n_candidates
FROM ratings r
LEFT JOIN titles t ON t.movie_id = r.movie_id
LEFT JOIN eligible e ON e.movie_id = r.movie_id
GROUP BY user_id
"""

TOP_USER_IDS_SQL = """
SELECT row_number() OVER (ORDER BY user_id DESC)::INT AS list_position, user_id FROM ratings QUALIFY list_position <= 3
"""

AUDIT_RATINGS_SQL = f"""
WITH {TITLES_CTE},
verdicts(check_name, found) AS (
    SELECT 'off_scale', NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)) FROM ratings
    UNION ALL SELECT 'unknown_movie', movie_id NOT IN (SELECT movie_id FROM movies) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) > 1 FROM ratings GROUP BY user_id, movie_id
    UNION ALL SELECT 'conflicting_pair', count(DISTINCT rating) > 1 FROM ratings GROUP BY user_id, movie_id
    UNION ALL SELECT 'repeated_movie', count(*) > 1 FROM movies GROUP BY movie_id
    UNION ALL SELECT 'unrated_movie', movie_id NOT IN (SELECT movie_id FROM ratings) FROM titles
    UNION ALL SELECT 'empty_title', title = '' FROM titles
    UNION ALL SELECT 'shared_title', count(*) OVER (PARTITION BY title) > 1 FROM titles
),
checks AS (
    SELECT unnest(['off_scale', 'unknown_movie', 'repeated_pair', 'conflicting_pair',
                   'repeated_movie', 'unrated_movie', 'empty_title', 'shared_title']) AS check_name
)
SELECT check_name, count(*) FILTER (found) AS n_found, count(found) AS n_checked
FROM checks LEFT JOIN verdicts USING (check_name)
GROUP BY check_name
"""

MOVIE_TOP_TAGS_SQL = f"""
WITH {TITLES_CTE},
cleaned AS (SELECT user_id, movie_id, regexp_replace(trim(lower(tag), ' '), ' +', ' ', 'g') AS tag FROM movie_tags),
votes AS (
    SELECT movie_id, tag, count(DISTINCT user_id) AS n_users
    FROM cleaned
    WHERE user_id IS NOT NULL AND tag <> ''
    GROUP BY ALL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag)::INT AS list_position,
       title, tag, n_users
FROM votes JOIN titles USING (movie_id)
QUALIFY list_position <= 5
"""
