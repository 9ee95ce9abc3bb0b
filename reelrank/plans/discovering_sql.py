"""Reference DuckDB queries for the exact similarity jobs."""

from reelrank.plans.recommending_sql import NON_ZERO_VECTORS_CTE
from reelrank.plans.shared_sql import ELIGIBLE_CTE, MOVIE_STATS_CTE

SIMILAR_MOVIES_SQL = f"""
WITH {ELIGIBLE_CTE}, {NON_ZERO_VECTORS_CTE},
compared AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM vectors a JOIN (SELECT * FROM vectors SEMI JOIN eligible USING (movie_id)) b ON a.movie_id <> b.movie_id
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INT
           AS list_position,
       similar_movie_id, similarity
FROM compared
QUALIFY list_position <= 5
"""

MOVIES_RATED_TOGETHER_SQL = f"""
WITH {MOVIE_STATS_CTE},
pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings JOIN movie_stats USING (movie_id) WHERE n_ratings > 25),
raters AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_raters FROM pairs),
compared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_both,
           count(*) / (a.n_raters + b.n_raters - count(*)) AS overlap
    FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_raters, b.n_raters
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY overlap DESC, other_movie_id)::INT AS list_position,
       other_movie_id, n_both, overlap
FROM compared
QUALIFY list_position <= 5
"""
