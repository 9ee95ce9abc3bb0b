"""Learn words and stems that indicate toxic text, in any language, from a bounded sample with labels.

A sample has a ``text``, a ``target`` from 0 (clean) to 1 (toxic), and a ``draw`` that identifies the row.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.kernels.arrays import to_matrix, to_vector_column
from reelrank.llm.minhash import compute_minhash_signatures, shingle_hashes
from reelrank.llm.terms import WILDCARD
from reelrank.llm.voters import LabelingFunctionSet, LabelingFunction
from reelrank.llm.words import apply_text_udf
from reelrank.sources.scratch import materialize

LETTERS = r"\p{L}+"
STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 64

# Minimum lift (toxic versus clean frequency) and log likelihood ratio for a term to be discriminative.
MIN_LIFT = 20
MIN_EVIDENCE = 10
MAX_TERMS = 512

# Minimum marginal gain to add a term to a lexicon: roughly, toxic documents covered minus clean documents matched.
MIN_GAIN = 0.75

# Number of MinHash values over three-word shingles. Texts that match on any of them are treated as duplicates.
DEDUP_HASHES = 4


def deduplicate_sample(sample: DataFrame, seed: int) -> DataFrame:
    """Remove exact and near duplicates, whose rare words would otherwise look like strong evidence."""

    def minhash_batch(texts: pa.Array) -> pa.Array:
        return to_vector_column(
            compute_minhash_signatures(
                *shingle_hashes(texts, 3), DEDUP_HASHES, seed
            ).astype(np.int64)
        )

    hashes = sample.select(
        "draw",
        "target",
        F.posexplode_outer(apply_text_udf(minhash_batch, "array<bigint>")),
    )
    first_per_bucket = hashes.groupBy("pos", "col", F.round("target")).agg(
        F.min("draw").alias("draw")
    )
    retained_ids = materialize(
        first_per_bucket.groupBy("draw").count().filter(F.col("count") == DEDUP_HASHES)
    )
    return sample.join(F.broadcast(retained_ids), "draw", "left_semi")


def find_discriminative_terms(sample: DataFrame) -> list[str]:
    """Return the words and stems (``stem*``) far more frequent in toxic texts, by descending log likelihood ratio."""
    length = F.length("text")
    toxic_share = sample.agg(
        F.try_divide(F.sum(length * F.col("target")), F.sum(length))
    ).first()[0]
    if not toxic_share or toxic_share >= 1:
        return []
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), 0))
    doc_words = sample.select("target", F.explode_outer(words).alias("word")).filter(
        F.length("word") <= MAX_WORD_LENGTH
    )
    word_counts = doc_words.groupBy("word").agg(
        F.sum("target").alias("toxic"), F.count("*").alias("total")
    )
    stems = [
        F.when(
            F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit(WILDCARD))
        )
        for n in STEM_LENGTHS
    ]
    # If all of a stem's words share the next character, it is redundant with a longer stem or the full word.
    extended_prefix = F.left("word", F.length("term"))
    is_branching = F.min(extended_prefix) != F.max(extended_prefix)
    term_counts = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("total").alias("total"),
            is_branching.alias("forks"),
        )
        .filter(F.col("forks") | ~F.col("term").endswith(WILDCARD))
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("total") - F.col("toxic")
    lift = toxic_count / (clean_count + 0.5) * (1 - toxic_share) / toxic_share
    llr = sum(
        F.zeroifnull(count * F.log(count / F.col("total") / share))
        for count, share in ((toxic_count, toxic_share), (clean_count, 1 - toxic_share))
    )
    discriminative = term_counts.filter((lift >= MIN_LIFT) & (llr >= MIN_EVIDENCE))
    return [
        row.term
        for row in discriminative.orderBy(F.round(llr, 6).desc(), "term")
        .limit(MAX_TERMS)
        .collect()
    ]


def learn_labeling_functions(
    sample: DataFrame, max_rows: int, n_lexicons: int, seed: int
) -> list[LabelingFunction]:
    """Learn one lexicon per bootstrap resample, and return a lenient and a strict labeling function for each."""
    terms = find_discriminative_terms(sample)
    if not terms:
        return []
    hits, targets = collect_feature_matrix(
        sample, LabelingFunctionSet((), terms).hits, len(terms), max_rows
    )
    rng = np.random.default_rng(seed)
    labeling_functions = []
    for i in range(1, n_lexicons + 1):
        lexicon = _select_covering_terms(
            terms, hits, targets, rng.exponential(size=len(targets))
        )
        labeling_functions.append(
            LabelingFunction(f"learned_{i}_lenient", True, lexicon, min_rate=0.3)
        )
        labeling_functions.append(
            LabelingFunction(
                f"learned_{i}_strict", True, lexicon, min_hits=2, min_rate=0.6
            )
        )
    return labeling_functions


def collect_feature_matrix(
    sample: DataFrame,
    featurize: Callable[[pa.Array], np.ndarray],
    n_features: int,
    max_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``n_features`` features and the target for up to ``max_rows`` texts, in deterministic order."""
    features = apply_text_udf(
        lambda texts: to_vector_column(featurize(texts)), "array<float>"
    )
    table = (
        sample.select("draw", "target", features.alias("values"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    return to_matrix(table["values"], n_features), table["target"].to_numpy()


def _select_covering_terms(
    terms: Sequence[str], hits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[str, ...]:
    """Select terms greedily. Each hit halves a toxic text's uncovered weight; hits in clean texts incur a cost."""
    has_hits = hits.any(axis=1)
    coverage = 1 - 0.5 ** hits[has_hits]
    uncovered = (weights * targets)[has_hits]
    costs = (weights * (1 - targets))[has_hits] @ coverage
    costs[targets[has_hits] @ (coverage > 0) < 2] = np.inf
    selected = []
    while (gains := uncovered @ coverage - costs).max() >= MIN_GAIN:
        best = gains.argmax()
        selected.append(terms[best])
        uncovered *= 1 - coverage[:, best]
        costs[
            [
                _subsumes_term(term, terms[best]) or _subsumes_term(terms[best], term)
                for term in terms
            ]
        ] = np.inf
    return tuple(selected)


def _subsumes_term(term: str, other: str) -> bool:
    return term == other or term.endswith(WILDCARD) and other.startswith(term[:-1])
