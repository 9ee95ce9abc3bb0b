"""A generative model of labeling function votes given the latent label (data programming; Ratner et al., 2016)."""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 300
TOLERANCE = 1e-5

# Labeling functions count as conditionally independent below this correlation. Weaker edges would only add noise.
MIN_CORRELATION = 0.25

# Additive smoothing: one pseudo-document per label, on which each labeling function votes with probability 0.1.
PSEUDO_COUNTS = np.outer([0.9, 0.1], [0.9, 0.1])

# Pseudo-count of clean documents with no votes. This prior labels all-abstain rows when the data is inconclusive.
ABSTAIN_CLEAN_PSEUDO_COUNT = 50

# This many known labels get half the total weight of the corpus; many more approach equal weight.
LABEL_SHRINKAGE_COUNT = 50


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu forest in which, given the label, each labeling function depends on at most one other.

    ``joint[y, i, j, a, b]`` is the joint probability of label ``y``, output ``a`` from function ``i`` and output
    ``b`` from function ``j``, where 1 is a vote and 0 an abstention. Redundant functions thus count about once.
    """

    says_toxic: np.ndarray
    joint: np.ndarray

    @property
    def single(self) -> np.ndarray:
        """``single[y, i, a]`` is the joint probability of label ``y`` and output ``a`` from function ``i``."""
        return self.joint[:, :, 0].sum(axis=-1)

    @property
    def toxic_share(self) -> float:
        """The estimated fraction of toxic documents."""
        return float(self.single[1, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each labeling function is correct when it votes."""
        vote_probs = self.single[..., 1]
        return np.where(self.says_toxic, vote_probs[1], vote_probs[0]) / vote_probs.sum(
            axis=0
        )

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between labeling functions, conditional on the label."""
        priors = self.single[:, 0].sum(axis=-1)
        vote_probs = self.single[..., 1]
        covariance = (
            self.joint[..., 1, 1].sum(axis=0) - (vote_probs.T / priors) @ vote_probs
        )
        variance = (vote_probs * (1 - vote_probs / priors[:, None])).sum(axis=0)
        np.fill_diagonal(covariance, variance)
        return covariance / np.sqrt(np.outer(variance, variance))

    @property
    def dependencies(self) -> list[tuple[int, int]]:
        """The edges of the maximum spanning forest of correlated pairs, weighted by conditional mutual information."""
        single, joint = self.single, self.joint
        independent = (
            single[:, :, None, :, None]
            * single[:, None, :, None, :]
            / joint.sum(axis=(3, 4), keepdims=True)
        )
        mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))
        correlated_pairs = map(
            tuple,
            np.argwhere(
                np.triu(np.abs(self.correlations) >= MIN_CORRELATION, 1)
            ).tolist(),
        )
        components = np.arange(len(mutual_info))
        edges = []
        for i, j in sorted(correlated_pairs, key=lambda pair: -mutual_info[pair]):
            if components[i] != components[j]:
                components[components == components[i]] = components[j]
                edges.append((i, j))
        return edges

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is toxic, for each row of votes."""
        votes = votes.astype(np.int8)
        prior_logit = np.log(self.toxic_share / (1 - self.toxic_share))
        single_llr, pair_llr = (
            np.log(table[1] / table[0]) - prior_logit
            for table in (self.single, self.joint)
        )
        vote_llr = single_llr[np.arange(votes.shape[1]), votes]
        logits = prior_logit + vote_llr.sum(axis=1)
        for i, j in self.dependencies:
            logits += (
                pair_llr[i, j, votes[:, i], votes[:, j]]
                - vote_llr[:, i]
                - vote_llr[:, j]
            )
        return logistic(logits)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, says_toxic: np.ndarray
) -> LabelModel:
    """Fit the model by expectation maximisation, rebuilding the forest in every iteration.

    Each row of ``votes`` is a vote pattern shared by ``counts`` documents. ``labels`` holds their label, or NaN.
    Known labels are optional; they keep the latent label from drifting to another attribute, such as language.
    """
    has_label = ~np.isnan(labels)
    weights = counts.astype(float)
    weights[has_label] *= max(
        1.0,
        weights[~has_label].sum() / (weights[has_label].sum() + LABEL_SHRINKAGE_COUNT),
    )
    toxic_probs = votes[:, says_toxic].sum(axis=1) > votes[:, ~says_toxic].sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        soft_labels = np.where(has_label, labels, toxic_probs)
        joint = np.stack(
            [
                _pair_counts(votes, weights * probs)
                for probs in (1 - soft_labels, soft_labels)
            ]
        )
        joint[0, :, :, 0, 0] += ABSTAIN_CLEAN_PSEUDO_COUNT
        model = LabelModel(says_toxic, joint / joint[:, 0, 0].sum())
        toxic_probs, previous_probs = model.posterior(votes), toxic_probs
        if np.abs(toxic_probs - previous_probs).max(initial=0) < TOLERANCE:
            break
    return model


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    both = (votes.T * weights) @ votes
    only_first = np.diag(both)[:, None] - both
    neither = weights.sum() - both - only_first - only_first.T
    return (
        np.maximum([[neither, only_first.T], [only_first, both]], 0).transpose(
            2, 3, 0, 1
        )
        + PSEUDO_COUNTS
    )
