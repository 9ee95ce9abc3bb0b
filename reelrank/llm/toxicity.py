"""A toxicity classifier trained with weak supervision.

1. Lexicon and regex labeling functions (LFs), built in or learned from known labels, vote on every document.
2. A generative label model estimates their accuracies and correlations from vote pattern counts.
3. Its posteriors serve as soft labels for a sample, which is used to train a standalone logistic regression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import uniform_draw
from reelrank.llm.label_model import LabelModel, fit_label_model, logistic
from reelrank.llm.lexicons import (
    learn_labeling_functions,
    collect_feature_matrix,
    find_discriminative_terms,
    deduplicate_sample,
)
from reelrank.llm.voters import (
    BUILT_IN_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    LabelingFunction,
)
from reelrank.llm.words import apply_text_udf
from reelrank.sources.scratch import materialize, scratch_scope

# Caps the number of vote patterns at 2**20, since the label model holds them in memory.
MAX_LABELING_FUNCTIONS = 20
LEARNED_LEXICONS = 4

TOXICITY_THRESHOLD = 0.5

# Under the prior, text without matches is non-toxic, and each LF's weight has the sign of its vote.
PRIOR_BIAS = -3.0
PRIOR_LF_WEIGHT = 1.0
L2_PENALTY = 0.3
NEWTON_STEPS = 50

# The labels come from the LFs, so a classifier that always sees LF features has little reason to learn others.
# LF features are zeroed in this fraction of the training rows that have other non-zero features.
LF_DROPOUT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the match rates from ``panel``, and the label model that produced its training labels."""

    panel: LabelingFunctionSet
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no matches."""

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                logistic(
                    (self.panel.features(texts) * self.weights).sum(axis=1) + self.bias
                )
            )

        return apply_text_udf(predict, "double", text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] = BUILT_IN_LABELING_FUNCTIONS,
    sample_rows: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs``, with optional ``(doc_id, toxic)`` ``labels`` for a subset.

    Votes are counted over all documents. Regardless of corpus size, lexicon learning uses at most
    ``sample_rows`` labelled rows, and the classifier at most ``sample_rows`` rows with posterior labels.

    Null text is treated as empty. Labels with a null id or value are ignored, and conflicting labels
    resolve to toxic. Samples are deduplicated. Other columns are never read. On empty input, the model
    falls back to its prior.
    """
    if not 0 < len(lfs) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"The label model takes from 1 to {MAX_LABELING_FUNCTIONS} voters."
        )
    texts = docs.select(
        "doc_id", "text", uniform_draw(seed, "doc_id", "text").alias("draw")
    )
    examples = texts.select("text", F.lit(None).cast("double").alias("target"))
    with scratch_scope(docs.sparkSession):
        if labels is not None:
            labelled_sample = deduplicate_sample(
                materialize(_sample_labelled_texts(texts, labels, sample_rows, seed)),
                seed,
            )
            n_lexicons = min(LEARNED_LEXICONS, (MAX_LABELING_FUNCTIONS - len(lfs)) // 2)
            lfs = [
                *lfs,
                *learn_labeling_functions(
                    labelled_sample, sample_rows, n_lexicons, seed
                ),
            ]
            examples = examples.unionByName(labelled_sample.select("text", "target"))
        lf_set = LabelingFunctionSet(lfs)
        label_model = _fit_label_model_from_votes(examples, lf_set)

        posterior = apply_text_udf(
            lambda batch: pa.array(label_model.posterior(lf_set.votes(batch))), "double"
        )
        sampled_texts = texts.filter(
            F.col("draw") < sample_rows / max(texts.count(), 1)
        )
        training_sample = deduplicate_sample(
            materialize(sampled_texts.withColumn("target", posterior)), seed
        )
        lf_terms = {term for lf in lfs for term in lf.terms}
        featurizer = LabelingFunctionSet(
            lfs,
            [
                term
                for term in find_discriminative_terms(training_sample)
                if term not in lf_terms
            ],
        )
        features, targets = collect_feature_matrix(
            training_sample, featurizer.features, featurizer.width, sample_rows
        )
    dropout_mask = features[:, len(lfs) :].any(axis=1) & (
        np.random.default_rng(seed).random(len(targets)) < LF_DROPOUT
    )
    features[dropout_mask, : len(lfs)] = 0
    lf_prior_weights = np.where(
        label_model.says_toxic, PRIOR_LF_WEIGHT, -PRIOR_LF_WEIGHT
    )
    weights = fit_logistic(
        features,
        targets,
        np.concatenate(
            [lf_prior_weights, np.zeros(len(featurizer.terms)), [PRIOR_BIAS]]
        ),
    )
    return ToxicityModel(featurizer, weights[:-1], float(weights[-1]), label_model)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows that score below ``TOXICITY_THRESHOLD``, preserving all columns and duplicates."""
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise soft-target cross-entropy, L2-regularised towards ``prior``, using Newton's method.

    The last weight is the bias.
    """
    features = np.column_stack([features, np.ones(len(features))])

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + L2_PENALTY / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        probabilities = logistic(features @ weights)
        gradient = (probabilities - targets) @ features + L2_PENALTY * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("double").alias("target")
    ).dropna()
    targets = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("target").alias("target"))
        .join(texts, "doc_id", "left_semi")
    )
    return texts.join(
        F.broadcast(targets.orderBy(uniform_draw(seed, "doc_id")).limit(max_rows)),
        "doc_id",
    )


def _fit_label_model_from_votes(
    examples: DataFrame, lf_set: LabelingFunctionSet
) -> LabelModel:
    bit_masks = 1 << np.arange(len(lf_set.voters))
    pattern = apply_text_udf(
        lambda texts: pa.array(lf_set.votes(texts) @ bit_masks), "bigint"
    )
    pattern_counts = (
        examples.select(pattern.alias("pattern"), "target")
        .groupBy("pattern", "target")
        .count()
        .toArrow()
    )
    patterns, targets, counts = (
        column.to_numpy()
        for column in pattern_counts.sort_by(
            [("pattern", "ascending"), ("target", "ascending")]
        ).columns
    )
    votes = (patterns[:, None] & bit_masks) > 0
    return fit_label_model(
        votes, counts, targets, np.array([lf.toxic for lf in lf_set.voters])
    )
