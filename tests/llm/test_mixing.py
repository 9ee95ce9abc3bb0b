from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.draws import allocate_capped_shares, permute, sample_shard_counts
from reelrank.llm.mixing import mix_sources
from tests.helpers import get_physical_plan
from tests.llm.corpora import create_documents_df, make_edge_case_rows, split_words


@pytest.fixture
def numbered_docs(spark):
    """Create documents from three skewed sources. Each word is unique and encodes its source and document id."""
    rows = []
    for doc_id in range(240):
        source = "aaaabc"[doc_id % 6]
        text = " ".join(
            f"{source}.{doc_id}.{word_index}" for word_index in range(doc_id * 7 % 45)
        )
        rows.append((doc_id, text, "en", source, len(text)))
    return create_documents_df(spark, rows)


def test_redistributes_excess_until_targets_are_within_caps():
    weights = np.array([5.0, 2.0, 1.0, 0.0])
    assert allocate_capped_shares(
        160, weights, np.array([20, 70, 500, 500])
    ).tolist() == [20, 70, 70, 0]
    assert allocate_capped_shares(160, weights, np.array([1, 2, 0, 9])).tolist() == [
        1,
        2,
        0,
        0,
    ]


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 99))
def test_permutation_contains_every_index_once(size, seed):
    assert sorted(permute(np.arange(size), size, [seed])) == list(range(size))


def test_permutations_are_uncorrelated_and_need_no_lookup_table():
    first, second = (permute(np.arange(5000), 10**15, [0, epoch]) for epoch in (0, 1))
    assert (
        np.abs(np.corrcoef([np.arange(5000), first, second]) - np.eye(3)).max() < 0.06
    )


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([50_000, 20_000, 10_003, 0])
    offsets, counts = map(
        np.array,
        zip(
            *(sample_shard_counts(shard, 200, quotas, 0) for shard in range(401)),
            strict=True,
        ),
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts.sum(axis=1).tolist() == [200] * 400 + [3]
    assert counts[:400, 0].var() == pytest.approx(200 * 5 / 8 * 3 / 8, rel=0.25)


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir, sample_table):
    docs = {row["doc_id"]: row for row in sample_table("documents")}
    sizes = Counter()
    sampled_words = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    low, high = 0, sizes.total()
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * size)
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )

    rows = jobs.source_mix(spark, sample_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert (row.size, row.source_size) == (
            len(split_words(docs[row.doc_id]["text"])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.501)


def test_blocks_documents_and_usage_are_consistent(numbered_docs, monkeypatch):
    monkeypatch.setattr("reelrank.llm.mixing.BUCKET_DOCUMENTS", 10)
    options = {
        "weights": {"a": 1, "b": 1},
        "total_share": 0.6,
        "block_words": 16,
        "shard_blocks": 8,
    }
    mixture = mix_sources(numbered_docs, **options)
    blocks = mixture.blocks().collect()
    usage = mixture.usage().collect()
    documents = mixture.documents().collect()

    words = Counter(word for block in blocks for word in block.text.split())
    assert words == Counter(word for row in documents for word in row.text.split())
    assert Counter(int(word.split(".")[1]) for word in words.elements()) == +Counter(
        {r.doc_id: r.taken for r in usage}
    )
    assert {(word[0], count) for word, count in words.items()} == {
        ("a", 1),
        ("b", 1),
        ("b", 2),
    }
    assert sorted(block[:2] for block in blocks) == [
        divmod(slot, 8) for slot in range(len(blocks))
    ]
    assert all(
        len(block.text.split()) == block.n_words and block.text[0] == block.source
        for block in blocks
    )
    assert sum(block.n_words != 16 for block in blocks) <= 3
    assert all(row.n_chars == len(row.text) for row in documents)
    assert sorted(
        mix_sources(numbered_docs.repartition(5), **options).usage().collect()
    ) == sorted(usage)


def test_two_epochs_repeat_every_non_blank_edge_case_row(odd_docs):
    mixture = mix_sources(odd_docs, [5, 2, 1], total_share=2)
    sizes = [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()]
    assert Counter(
        (row.doc_id, row.size, row.taken) for row in mixture.usage().collect()
    ) == Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert mixture.documents().dtypes == odd_docs.dtypes
    assert Counter(mixture.documents().collect()) == Counter(
        2 * [r for r in odd_docs.collect() if split_words(r.text)]
    )


def test_slots_are_not_broadcast(numbered_docs):
    assert "Broadcast" not in get_physical_plan(mix_sources(numbered_docs, [1]).spans)


def test_empty_input_returns_empty_mixture(no_docs):
    mixture = mix_sources(no_docs, [1])
    assert mixture.usage().collect() == mixture.blocks().collect() == []


def test_rejects_negative_weights(numbered_docs):
    with pytest.raises(ValueError, match="Weights"):
        mix_sources(numbered_docs, [1, -1])
