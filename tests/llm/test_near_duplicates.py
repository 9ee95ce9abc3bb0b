from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import jobs
from reelrank.llm.minhash import ShingleSets, MinHashSketcher
from reelrank.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    split_words,
)


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(docs, width, threshold_pct):
    sets = [get_shingles(text, width) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        sizes = sorted([len(sets[left]), len(sets[right])])
        if (
            sizes[0]
            and 100 * sizes[0] >= threshold_pct * sizes[1]
            and groups[left] is not groups[right]
        ):
            intersection_size = len(sets[left] & sets[right])
            if 100 * intersection_size >= threshold_pct * (
                sum(sizes) - intersection_size
            ):
                merged = groups[left] | groups[right]
                for row in merged:
                    groups[row] = merged
    min_ids = [
        min((docs[row][0] for row in group if docs[row][0] is not None), default=None)
        for group in groups
    ]
    return [
        (id_, len(s), min_id, id_ == min_id)
        for (id_, _), s, min_id in zip(docs, sets, min_ids, strict=True)
    ]


def assert_groups(result_df, expected):
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimates_are_unbiased(bits):
    sketcher = MinHashSketcher(3, 0.8, bits, seed=0)
    errors = []
    for seed in range(60):
        texts = [
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed, n_edits=seed),
        ]
        signatures = np.array(
            sketcher.sketch(pa.array(texts)).field("signature").to_pylist()
        ).view(np.uint64)
        left, right = (get_shingles(text, 3) for text in texts)
        errors.append(
            sketcher.estimate(signatures[1:], signatures[0])[0]
            - len(left & right) / len(left | right)
        )
    assert signatures.shape == (2, 3 * bits)
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.09


def test_intersection_and_union_sizes_are_exact():
    texts = [
        apply_random_edits(generate_text(0, 300), seed, seed) for seed in range(8)
    ] + [generate_text(1, 9000), "a b", "A b a b a b a b a b"]
    shingle_sets = ShingleSets(pa.array(texts), 7)
    expected_sets = [get_shingles(text, 7) for text in texts]
    for row, a in enumerate(expected_sets):
        intersections, unions = shingle_sets.overlap(row, np.arange(len(texts)))
        assert list(zip(intersections, unions, strict=True)) == [
            (len(a & b), len(a | b)) for b in expected_sets
        ]


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_table):
    docs = [(row["doc_id"], row["text"]) for row in sample_table("documents")]
    assert_groups(
        jobs.near_duplicates(spark, sample_dir),
        brute_force_duplicate_groups(docs, 3, 85),
    )


def test_matches_brute_force_on_skewed_buckets_chains_and_threshold_boundary(
    spark, monkeypatch, outgrown
):
    monkeypatch.setattr("reelrank.llm.near_duplicates.BLOCK_SHINGLES", 6000)
    # Most pairs fall just below the similarity threshold, so the few matches are spread across blocks.
    sparse_cluster = [
        apply_random_edits(generate_text(0, 150), seed, 3) for seed in range(120)
    ]
    sparse_cluster += [
        apply_random_edits(text, seed, 2)
        for seed, text in enumerate(sparse_cluster[:40], 500)
    ]
    dense_cluster = [
        apply_random_edits(generate_text(1, 150), seed, 1) for seed in range(120)
    ] + [generate_text(1, 150)] * 60
    words = [f"w{number}" for number in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 5)]
    at_threshold = [" ".join(words[350 : 350 + size]) for size in (22, 19)]
    below_threshold = [" ".join(words[375 : 375 + size]) for size in (22, 18)]
    texts = sparse_cluster + dense_cluster + chain + at_threshold + below_threshold
    assert_groups(
        near_duplicate_groups(create_texts_df(spark, texts), 3, 0.85),
        brute_force_duplicate_groups(list(enumerate(texts)), 3, 85),
    )


def test_skewed_bucket_join_avoids_row_explosion(spark, monkeypatch):
    monkeypatch.setattr("reelrank.llm.near_duplicates.BLOCK_SHINGLES", 26_000)
    texts = [apply_random_edits(generate_text(0, 150), seed, 3) for seed in range(200)]
    docs_df = create_texts_df(spark, texts)
    join_row_counts = []
    original_join = type(docs_df).join

    def counting_join(left, right, on, how=None):
        joined_df = original_join(left, right, on, how)
        if on in ("bucket", ["bucket"]):
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(docs_df), "join", counting_join)
    assert_groups(
        near_duplicate_groups(docs_df, 3, 0.85),
        brute_force_duplicate_groups(list(enumerate(texts)), 3, 85),
    )
    assert (
        max(join_row_counts)
        <= len(texts) * MinHashSketcher(3, 0.85, bits=2, seed=0).n_bands
    )


def test_matches_brute_force_on_edge_case_rows(odd_docs):
    assert_groups(
        near_duplicate_groups(odd_docs),
        brute_force_duplicate_groups([row[:2] for row in make_edge_case_rows()], 5, 80),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = {row for row in odd_docs.collect() if row.doc_id not in (6, 2**63 - 1)}
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
