"""Default recommender settings. Jobs and operators accept each one as an argument."""

# Training: candidate ranks, iterations per fit, and regularisation strength per rating.
RANKS = (4, 8, 12)
ITERATIONS = 10
REGULARISATION = 0.01

# Train/validation/test split weights, and the seed for all random operations.
SPLIT_WEIGHTS = (6, 2, 2)
SEED = 0

# Ranks of the model retrained on all ratings and of the default stored model used for serving.
RETRAIN_RANK = 4
SERVING_RANK = 12

# Recommend TOP_K movies, each with strictly more than MIN_SUPPORT_THRESHOLD ratings.
TOP_K = 5
MIN_SUPPORT_THRESHOLD = 25

# Minimum rating (inclusive) for a movie to count as liked.
LIKED_RATING_THRESHOLD = 4.0

# Sample sign-up profile, as (user id, movie id, rating) tuples.
SAMPLE_PROFILE = (
    (0, 260, 4),
    (0, 1, 3),
    (0, 16, 3),
    (0, 25, 4),
    (0, 32, 4),
    (0, 335, 1),
    (0, 379, 1),
    (0, 296, 3),
    (0, 858, 5),
    (0, 50, 4),
)
