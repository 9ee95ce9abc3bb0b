"""DuckDB reference queries for the expected output of the loading jobs."""

from reelrank.plans.shared_sql import CLEAN_EVENTS_CTE

NUMBERED_CTE = """numbered AS (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY byte_offset) AS line_number,
           string_split(line_text, ',') AS field
    FROM csv_lines
)"""

PARSED_CTE = rf"""{NUMBERED_CTE},
fields AS (
    SELECT *,
           if(regexp_full_match(field[1], '[+-]?[0-9]+'), try_cast(field[1] AS INT), NULL)::BIGINT AS first_id,
           if(regexp_full_match(field[2], '[+-]?[0-9]+'), try_cast(field[2] AS INT), NULL)::BIGINT AS second_id,
           if(regexp_full_match(field[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
              try_cast(trim(field[3]) AS DOUBLE), NULL) AS number,
           array_to_string(field[2:], ',') AS rest
    FROM numbered
    WHERE file_name IN ('ratings.csv', 'movies.csv')
),
checked AS (
    SELECT *, coalesce(first_id IS NOT NULL AND CASE
               WHEN file_name = 'ratings.csv' THEN second_id IS NOT NULL AND isfinite(number)
               WHEN rest LIKE '"%' THEN regexp_matches(rest, '^"([^"]|"")*"(,|$)')
               ELSE replace(rest, ',', '') <> ''
           END, false) AS ok
    FROM fields
),
parsed AS (
    SELECT folder, file_name, byte_offset, line_number, line_text, ok,
           CASE WHEN ok THEN 'ok'
                WHEN line_number = 1 AND field[1] = if(file_name = 'ratings.csv', 'userId', 'movieId') THEN 'header'
                ELSE 'malformed' END AS status,
           if(ok AND file_name = 'ratings.csv', first_id, NULL) AS user_id,
           if(ok, if(file_name = 'ratings.csv', second_id, first_id), NULL) AS movie_id,
           if(ok AND file_name = 'ratings.csv', number, NULL) AS rating,
           if(ok AND file_name = 'movies.csv', field[2], NULL) AS title_cut,
           if(title_cut LIKE '"%', replace(regexp_extract(rest, '^"(([^"]|"")*)"(,|$)', 1), '""', '"'), title_cut)
               AS title
    FROM checked
)"""

LOADED_CTE = f"""{PARSED_CTE},
loaded AS (
    SELECT folder, replace(file_name, '.csv', '') AS table_name, line_number AS row_key,
           user_id, movie_id, rating, title
    FROM parsed
    WHERE folder NOT IN (SELECT folder FROM parsed WHERE NOT ok)
)"""

INGEST_DATASET_SQL = f"WITH {LOADED_CTE} SELECT * FROM loaded"

RELOAD_DATASET_SQL = f"""
WITH {LOADED_CTE},
versions AS (
    SELECT * FROM loaded
    UNION ALL BY NAME SELECT 'ratings' AS table_name, * FROM ratings
    UNION ALL BY NAME SELECT 'movies' AS table_name, * FROM movies
)
SELECT table_name, row_key, user_id, movie_id, rating, title, folder
FROM versions
QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY folder DESC NULLS LAST) = 1
"""

NAMED_TABLES_SQL = f"""
WITH seen AS (
    SELECT 'after' AS stage, * FROM ({RELOAD_DATASET_SQL})
    UNION ALL BY NAME SELECT 'before' AS stage, * FROM ratings
    UNION ALL BY NAME SELECT 'before' AS stage, * FROM movies
)
SELECT stage, movie_id, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       count(title) AS n_listed, arg_max(title, row_key) AS title
FROM seen
GROUP BY ALL
"""

PUT_ROWS_SQL = f"""
WITH {PARSED_CTE},
delivered AS (
    SELECT line_number AS row_key, user_id, movie_id, rating
    FROM parsed
    WHERE file_name = 'ratings.csv'
    QUALIFY folder = max(folder) OVER () AND ok
)
SELECT * FROM delivered UNION ALL BY NAME SELECT * FROM ratings ANTI JOIN delivered USING (row_key)
"""

VALIDATE_DELIVERIES_SQL = f"""
WITH {PARSED_CTE},
expected AS (SELECT DISTINCT folder, unnest(['ratings.csv', 'movies.csv']) AS file_name FROM csv_lines),
files AS (
    SELECT folder, file_name, count(ok) AS n_lines, count(*) FILTER (NOT ok) AS n_malformed,
           min(line_number) FILTER (NOT ok) AS first_bad_line,
           arg_min(line_text, line_number) FILTER (NOT ok) AS first_bad_text
    FROM expected LEFT JOIN parsed USING (folder, file_name)
    GROUP BY ALL
)
SELECT folder, file_name,
       CASE WHEN n_lines = 0 THEN 'missing' WHEN n_malformed > 0 THEN 'malformed' ELSE 'ok' END AS status,
       n_lines, n_malformed, first_bad_line, first_bad_text,
       max(n_malformed) OVER (PARTITION BY folder) = 0 AS folder_accepted
FROM files
"""

READ_RATINGS_CSV_SQL = f"""
WITH {PARSED_CTE}
SELECT folder, line_number, status, user_id, movie_id, rating FROM parsed WHERE file_name = 'ratings.csv'
"""

READ_MOVIES_CSV_SQL = f"""
WITH {PARSED_CTE}
SELECT folder, line_number, status, movie_id, title, title_cut FROM parsed WHERE file_name = 'movies.csv'
"""

SCAN_BY_SUFFIX_SQL = f"""
WITH {NUMBERED_CTE}
SELECT folder, file_name, line_number, line_text
FROM numbered
WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
"""

WITH_ROW_KEY_SQL = f"""
WITH {NUMBERED_CTE}
SELECT folder, file_name, line_number AS row_key, line_text
FROM numbered
WHERE file_name IN ('ratings.csv', 'movies.csv')
"""

APPEND_DELIVERED_RATINGS_SQL = f"""
WITH {PARSED_CTE}
SELECT (SELECT coalesce(max(row_key), 0) FROM ratings) + row_number() OVER (ORDER BY folder, byte_offset) AS row_key,
       user_id, movie_id, rating, folder
FROM parsed
WHERE file_name = 'ratings.csv' AND ok
"""

MERGE_RATING_FEED_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
held AS (SELECT user_id, movie_id, arg_max(rating, row_key) AS previous_rating FROM ratings GROUP BY ALL),
newest AS (
    SELECT user_id, movie_id, rating AS new_rating
    FROM counted_events
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY effective_at DESC, event_id DESC) = 1
)
SELECT user_id, movie_id, coalesce(new_rating, previous_rating) AS rating, previous_rating,
       CASE WHEN previous_rating IS NULL THEN 'inserted'
            WHEN new_rating <> previous_rating THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM held FULL JOIN newest USING (user_id, movie_id)
"""

LOAD_TAGS_SQL = """
WITH dated AS (SELECT *, try_strptime(tagged_at, '%Y-%m-%d %H:%M:%S') AS written FROM movie_tags)
SELECT user_id, movie_id, tag, tagged_at,
       CASE WHEN regexp_full_match(tagged_at, '[0-9]{1,10}') THEN to_timestamp(tagged_at::BIGINT)
            WHEN strftime(written, '%Y-%m-%d %H:%M:%S') = tagged_at AND year(written) > 0 THEN timezone('UTC', written)
       END AS tagged_time
FROM dated
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND replace(tag, ' ', '') <> ''
"""

STORED_RATINGS_SQL = "SELECT row_key, user_id, movie_id, rating FROM ratings"
