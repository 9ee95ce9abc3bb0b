"""DuckDB SQL equivalent of the request stream's final output table."""

from reelrank.plans.shared_sql import (
    ELIGIBLE_CTE,
    REQUESTED_USERS_CTE,
    build_top_five_sql,
)

STREAM_RECOMMEND_ON_REQUEST_SQL = f"""
WITH {ELIGIBLE_CTE}, {REQUESTED_USERS_CTE}
SELECT DISTINCT request_id, list_position, user_id, movie_id, title, prediction
FROM score_requests JOIN {build_top_five_sql(users="requested_raters")} USING (user_id) JOIN titles USING (movie_id)
"""
