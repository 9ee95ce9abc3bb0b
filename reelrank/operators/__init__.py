"""Reusable DataFrame transformations, independent of the storage layer."""

from reelrank.operators.als import Score, Setup, open_trainer
from reelrank.operators.audit import audit_ratings
from reelrank.operators.biases import fit_biases
from reelrank.operators.catalogue import (
    attach_movie_columns,
    attach_rating_counts,
    attach_titles,
    catalogue_counts,
    eligible_movies,
    distinct_movie_ids,
    movie_overview,
    movie_titles,
    unrated_for_profile,
    unrated_per_user,
    user_movie_grid,
    user_rating_stats,
)
from reelrank.operators.clustering import SEGMENTS, cluster_users
from reelrank.operators.cooccurrence import top_cooccurring_movies
from reelrank.operators.deliveries import (
    REPORT_COLUMNS,
    filter_accepted_records,
    check_deliveries,
    check_records,
    parse_delivery_records,
    select_files_to_load,
    filter_by_file_suffix,
    filter_by_file_name,
    parse_movies,
    parse_ratings,
    require_complete,
    with_row_key,
    with_status,
    clear_parsed_text,
    drop_headers,
)
from reelrank.operators.evaluation import (
    join_ratings_with_predictions,
    compute_baseline_rmse,
    select_best_rank,
    compute_calibration,
    build_cold_start_report,
    estimate_error_quantiles,
    compute_recommendation_overlap,
    flag_best_candidate,
    get_new_liked_pairs,
    compute_ranking_metrics,
    rmse,
    compute_rmse_by_support,
    compute_rmse_per_model,
    compute_rmse_with_duplicates,
)
from reelrank.operators.events import (
    LATEST_EVENTS_SCHEMA,
    filter_complete_events,
    clean_events,
    deduplicate_by_key,
    get_latest_stored_ratings,
    get_events_to_upsert,
)
from reelrank.operators.graph import (
    MIN_CORE_MOVIES,
    connected_components,
    rating_components,
    support_core,
)
from reelrank.operators.joins import join_lookup
from reelrank.operators.model import FactorModel, ModelSet
from reelrank.operators.ranking import (
    first_per_group,
    add_line_numbers,
    add_row_numbers,
    top_k_overall,
    top_k_per_group,
)
from reelrank.operators.ratings import (
    RATING_KEY_COLUMNS,
    RATING_COLUMNS,
    append_ratings,
    estimate_distinct_raters,
    as_ratings,
    get_distinct_users,
    get_existing_users,
    filter_min_support,
    filter_users,
    is_complete_rating,
    preaggregate_hot_users,
    select_movie_ids,
    compute_movie_rating_stats,
    get_rated_pairs_for_users,
    get_rated_movies_per_user,
    build_rating_histories,
    select_rating_pairs,
    compute_rating_stats,
    compute_rating_totals,
    split_hot_users,
    get_top_user_ids,
    select_user_ids,
)
from reelrank.operators.recommending import (
    RECOMMENDATION_KEY_COLUMNS,
    explain,
    compute_exposure,
    diff_recommendations,
    preview_predictions,
    recommend,
    recommend_by_fold_in,
    recommend_per_model,
    recommend_with_fallback,
    update_recommendations,
    score_catalogue,
    score_unrated,
    split_new_and_existing_profiles,
    get_top_predictions,
)
from reelrank.operators.refitting import (
    add_equations,
    refit_factors,
    solve_normal_equations,
    aggregate_normal_equations,
)
from reelrank.operators.scoring import (
    MATCH_SCHEMA,
    find_top_k_movies,
    find_top_k_users,
    find_approx_top_k_movies,
    normalize_vectors,
)
from reelrank.operators.similarity import find_similar_movies, find_similar_users
from reelrank.operators.splits import assign_split_index, split_ratings, add_split_name
from reelrank.operators.tag_matching import recommend_by_tags
from reelrank.operators.tags import get_top_tags, get_invalid_tags, get_valid_tags
from reelrank.operators.training import (
    SweepCandidate,
    SweepResult,
    backtest,
    cross_validate,
    argmin_finite,
    retrain_with_profile,
    sweep_ranks,
    train_als,
    train_as_of,
    train_with_mllib,
    warm_start,
)
