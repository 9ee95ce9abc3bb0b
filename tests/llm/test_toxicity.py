import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import jobs
from reelrank.llm.corpus import read_table
from reelrank.llm.label_model import fit_label_model, logistic
from reelrank.llm.toxicity import drop_toxic, fit_logistic, fit_toxicity, held_out
from reelrank.llm.voters import BUILT_IN_LABELING_FUNCTIONS, LabelingFunctionSet
from reelrank.sources.literals import create_literal_df
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
)

LABEL_COLUMNS = "doc_id bigint, toxic int"


def collect_scores(spark, model, texts):
    return [
        score
        for _, score in sorted(
            create_texts_df(spark, texts).select("doc_id", model.score()).collect()
        )
    ]


def test_labeling_functions_match_patterns_and_respect_word_boundaries():
    # The toxic example is synthetic.
    texts = pa.array(
        [
            "You are such a total FOOL. Shut up, idiots!",
            "A closer look at the dumbbell. Thank you.",
            "",
        ]
    )
    votes = LabelingFunctionSet(BUILT_IN_LABELING_FUNCTIONS).votes(texts)
    names = [
        [
            lf.name
            for lf, voted in zip(BUILT_IN_LABELING_FUNCTIONS, row, strict=True)
            if voted
        ]
        for row in votes
    ]
    assert names == [["insults", "name_calling", "dismissals"], ["courtesy"], []]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None],
        [0.8, 0.6, 0.7, 0.5, 0.1, 0.6],
        [0.02, 0.05, 0.1, 0.03, 0.5, 0.15],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(is_toxic)) < 0.02)])
    polarities = np.arange(7) != 4
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)

    expected_accuracies = [
        (is_toxic[votes[:, lf_index]] == polarities[lf_index]).mean()
        for lf_index in range(7)
    ]
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(expected_accuracies, abs=0.03)
    assert model.correlations[5, 6] > 0.85
    assert np.abs(model.correlations[:6, :6] - np.eye(6)).max() < 0.1
    assert model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    ).round().tolist() == [0, 1]


def test_classifier_recovers_weights_from_soft_targets():
    features = np.random.default_rng(0).normal(size=(20_000, 3))
    targets = logistic(features @ [2.0, -1.0, 0.0] + 0.5)
    assert fit_logistic(features, targets, np.zeros(4)) == pytest.approx(
        [2, -1, 0, 0.5], abs=0.01
    )


@pytest.mark.parametrize(("scale", "lowest_f1"), [("sf0.01", 0.85), ("sf0.1", 0.95)])
def test_holdout_f1_meets_threshold(spark, sample_root, scale, lowest_f1):
    data_dir = str(sample_root / scale)
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.toxic is not None]
    f1 = (
        2
        * sum(row.toxic * row.predicted for row in holdout_rows)
        / sum(row.toxic + row.predicted for row in holdout_rows)
    )
    assert f1 >= lowest_f1


def test_learns_new_stem_and_ignores_near_duplicates_and_holdout_labels(spark):
    # "grozz" is a toxic word stem invented for this test.
    toxic_texts = [
        f"{generate_text(seed, 80)} grozz{'aeiou'[seed % 5]} grozz{'klmn'[seed % 4]}"
        for seed in range(40)
    ]
    toxic_texts += [
        apply_random_edits(f"{generate_text(40, 200)} lighthouse", seed, 1)
        + " grozzu grozzi"
        for seed in range(100)
    ]
    docs = create_texts_df(
        spark, toxic_texts + [generate_text(seed, 80) for seed in range(100, 500)]
    )
    labels = docs.select(
        "doc_id",
        ((F.col("doc_id") < len(toxic_texts)) != held_out()).cast("int").alias("toxic"),
    )

    model = jobs.fit_default_toxicity_model(docs, labels)

    unseen_texts = [
        f"{generate_text(900, 80)} {suffix}"
        for suffix in ("grozzy Grozzest", "lighthouse " * 3, "")
    ]
    assert [score >= 0.5 for score in collect_scores(spark, model, unseen_texts)] == [
        True,
        False,
        False,
    ]
    assert drop_toxic(docs, model).agg(F.min("doc_id"), F.count("*")).first() == (
        len(toxic_texts),
        400,
    )


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    # Synthetic toxic examples: "blorp" is not in any lexicon, but co-occurs with terms that are.
    toxic_texts = [
        f"{generate_text(seed, 60)} stupid idiot scum blorp blorp" for seed in range(40)
    ]
    model = fit_toxicity(
        create_texts_df(
            spark, toxic_texts + [generate_text(seed, 60) for seed in range(100, 400)]
        )
    )
    toxic_score, clean_score = collect_scores(
        spark, model, [generate_text(900, 60) + " blorp" * 6, generate_text(900, 60)]
    )
    assert toxic_score > 0.5 > 0.05 > clean_score


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = create_literal_df(
        spark, [(None, 1), (4, None), (10, 0), (10, 0), (5, 0), (99, 1)], LABEL_COLUMNS
    )
    model = jobs.fit_default_toxicity_model(odd_docs, labels)
    filtered_docs = drop_toxic(odd_docs, model)
    assert (filtered_docs.columns, filtered_docs.count()) == (
        odd_docs.columns,
        len(make_edge_case_rows()),
    )
    null_score, empty_score, toxic_suffix_score = collect_scores(
        spark, model, [None, "", generate_text(0, 50_000) + " idiot" * 500]
    )
    assert 0 < null_score == empty_score < toxic_suffix_score


def test_empty_input_falls_back_to_prior(spark, no_docs):
    model = jobs.fit_default_toxicity_model(
        no_docs, create_literal_df(spark, [], LABEL_COLUMNS)
    )
    assert drop_toxic(no_docs, model).collect() == []
    assert collect_scores(spark, model, ["hello"])[0] < 0.1
