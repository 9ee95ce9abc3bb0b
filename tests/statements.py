"""Map each deterministic job to the reference SQL query that defines its expected result."""

from reelrank.plans import (
    discovering,
    discovering_sql,
    evaluating,
    evaluating_sql,
    loading,
    loading_sql,
    predicting,
    predicting_sql,
    preparing,
    preparing_sql,
    recommending,
    recommending_sql,
    summaries,
    summaries_sql,
)
from reelrank.streaming import (
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    serving,
    serving_sql,
)

STATEMENTS = {
    loading.ingest_dataset: loading_sql.INGEST_DATASET_SQL,
    loading.reload_dataset: loading_sql.RELOAD_DATASET_SQL,
    loading.publish_named_tables: loading_sql.NAMED_TABLES_SQL,
    loading.validate_deliveries: loading_sql.VALIDATE_DELIVERIES_SQL,
    loading.read_ratings_csv: loading_sql.READ_RATINGS_CSV_SQL,
    loading.read_movies_csv: loading_sql.READ_MOVIES_CSV_SQL,
    loading.scan_by_suffix: loading_sql.SCAN_BY_SUFFIX_SQL,
    loading.with_row_key: loading_sql.WITH_ROW_KEY_SQL,
    loading.append_delivered_ratings: loading_sql.APPEND_DELIVERED_RATINGS_SQL,
    loading.merge_rating_feed: loading_sql.MERGE_RATING_FEED_SQL,
    loading.load_tags: loading_sql.LOAD_TAGS_SQL,
    loading.put_rows: loading_sql.PUT_ROWS_SQL,
    loading.scan_table: loading_sql.STORED_RATINGS_SQL,
    preparing.as_ratings: preparing_sql.AS_RATINGS_SQL,
    preparing.profile_ratings: preparing_sql.PROFILE_RATINGS_SQL,
    preparing.append_profile_ratings: preparing_sql.APPEND_PROFILE_RATINGS_SQL,
    preparing.append_ratings: preparing_sql.APPEND_RATINGS_SQL,
    preparing.split_ratings: preparing_sql.SPLIT_RATINGS_SQL,
    preparing.filter_users: preparing_sql.FILTER_USERS_SQL,
    preparing.movie_titles: preparing_sql.MOVIE_TITLES_SQL,
    preparing.movie_ids: preparing_sql.MOVIE_IDS_SQL,
    preparing.user_ids: preparing_sql.USER_IDS_SQL,
    preparing.rating_pairs: preparing_sql.RATING_PAIRS_SQL,
    summaries.movie_rating_stats: summaries_sql.MOVIE_RATING_STATS_SQL,
    summaries.filter_min_support: summaries_sql.FILTER_MIN_SUPPORT_SQL,
    summaries.top_rated_movies: summaries_sql.TOP_RATED_MOVIES_SQL,
    summaries.rated_movies_per_user: summaries_sql.RATED_MOVIES_PER_USER_SQL,
    summaries.rating_histories: summaries_sql.RATING_HISTORIES_SQL,
    summaries.user_rating_stats: summaries_sql.USER_RATING_STATS_SQL,
    summaries.top_user_ids: summaries_sql.TOP_USER_IDS_SQL,
    summaries.audit_ratings: summaries_sql.AUDIT_RATINGS_SQL,
    summaries.movie_top_tags: summaries_sql.MOVIE_TOP_TAGS_SQL,
    predicting.predict_ratings: predicting_sql.PREDICT_RATINGS_SQL,
    predicting.attach_titles: predicting_sql.ATTACH_TITLES_SQL,
    predicting.attach_rating_counts: predicting_sql.ATTACH_RATING_COUNTS_SQL,
    predicting.preview_predictions: predicting_sql.PREVIEW_PREDICTIONS_SQL,
    predicting.score_existing_users: predicting_sql.SCORE_EXISTING_USERS_SQL,
    predicting.top_predictions: predicting_sql.TOP_PREDICTIONS_SQL,
    predicting.score_catalogue_for_top_users: predicting_sql.SCORE_CATALOGUE_FOR_TOP_USERS_SQL,
    predicting.unrated_per_user: predicting_sql.UNRATED_PER_USER_SQL,
    predicting.unrated_for_profile: predicting_sql.UNRATED_FOR_PROFILE_SQL,
    predicting.user_movie_grid: predicting_sql.USER_MOVIE_GRID_SQL,
    recommending.recommend_for_all_users: recommending_sql.RECOMMEND_FOR_ALL_USERS_SQL,
    recommending.recommend_with_fallback: recommending_sql.RECOMMEND_WITH_FALLBACK_SQL,
    recommending.recommend_rare_movies_by_tags: recommending_sql.RARE_MOVIES_BY_TAGS_SQL,
    recommending.refresh_recommendations: recommending_sql.REFRESH_RECOMMENDATIONS_SQL,
    recommending.audience_for_movies: recommending_sql.AUDIENCE_FOR_MOVIES_SQL,
    recommending.explain_recommendations: recommending_sql.EXPLAIN_RECOMMENDATIONS_SQL,
    recommending.recommendation_exposure: recommending_sql.RECOMMENDATION_EXPOSURE_SQL,
    evaluating.actual_vs_predicted: evaluating_sql.ACTUAL_VS_PREDICTED_SQL,
    evaluating.rmse: evaluating_sql.RMSE_SQL,
    evaluating.model_rmse: evaluating_sql.MODEL_RMSE_SQL,
    evaluating.best_rank: evaluating_sql.BEST_RANK_SQL,
    evaluating.best_stored_rank: evaluating_sql.BEST_STORED_RANK_SQL,
    evaluating.rmse_by_support: evaluating_sql.RMSE_BY_SUPPORT_SQL,
    evaluating.prediction_calibration: evaluating_sql.PREDICTION_CALIBRATION_SQL,
    evaluating.cold_start_report: evaluating_sql.COLD_START_REPORT_SQL,
    evaluating.baseline_rmse: evaluating_sql.BASELINE_RMSE_SQL,
    evaluating.ranking_quality: evaluating_sql.RANKING_QUALITY_SQL,
    evaluating.compare_model_recommendations: evaluating_sql.COMPARE_MODEL_RECOMMENDATIONS_SQL,
    discovering.similar_movies: discovering_sql.SIMILAR_MOVIES_SQL,
    discovering.movies_rated_together: discovering_sql.MOVIES_RATED_TOGETHER_SQL,
    ingestion.stream_ingest_ratings: ingestion_sql.STREAM_INGEST_RATINGS_SQL,
    ingestion.stream_upsert_ratings: ingestion_sql.STREAM_UPSERT_RATINGS_SQL,
    ingestion.stream_movie_rating_stats: ingestion_sql.STREAM_MOVIE_RATING_STATS_SQL,
    ingestion.stream_support_reached: ingestion_sql.STREAM_SUPPORT_REACHED_SQL,
    monitoring.stream_score_ratings: monitoring_sql.STREAM_SCORE_RATINGS_SQL,
    monitoring.stream_daily_rmse: monitoring_sql.STREAM_DAILY_RMSE_SQL,
    serving.stream_recommend_on_request: serving_sql.STREAM_RECOMMEND_ON_REQUEST_SQL,
}
