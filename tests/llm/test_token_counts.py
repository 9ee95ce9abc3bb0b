from collections import Counter
from random import Random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.corpus import tokenizer_file
from reelrank.llm.token_counts import (
    UNKNOWN_PENALTY,
    UnigramModel,
    count_tokens,
    read_pieces,
    segment,
)
from tests.llm.corpora import make_edge_case_rows

PIECE_SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3,
    "ab": -4,
    "▁a": -3,
    "bab": -5,
    "abab": -8,
    "éa": -1,
    "xxx": -1,
}


def viterbi(word, piece_scores, unknown_score):
    best = [(0, 0.0)]
    for end in range(1, len(word) + 1):
        edges = [
            (start, 1, piece_scores.get(word[start:end]))
            for start in range(max(end - 16, 0), end)
        ]
        if word[end - 1] not in piece_scores:
            edges.append((end - 1, len(word[end - 1].encode()), unknown_score))
        candidates = [
            (best[start][0] + n, best[start][1] + score)
            for start, n, score in edges
            if score is not None
        ]
        best.append(max(candidates, key=lambda candidate: candidate[1]))
    return best[-1]


def reference_token_counts(texts, piece_scores):
    unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY
    pre_tokenized = [
        ["▁" + word for word in text.split(" ")] if text else [] for text in texts
    ]
    counts = {
        word: viterbi(word, piece_scores, unknown_score)[0]
        for word in set().union(*pre_tokenized)
    }
    return [
        (len(words), sum(counts[word] for word in words)) for words in pre_tokenized
    ]


@settings(deadline=None)
@given(st.lists(st.text("▁abéx漢😀", max_size=12)))
def test_trie_segmentation_matches_per_word_viterbi(words):
    counts, scores = segment(words, UnigramModel(PIECE_SCORES))
    assert list(zip(counts, scores, strict=True)) == [
        viterbi(word, PIECE_SCORES, -8 - UNKNOWN_PENALTY) for word in words
    ]


def test_long_word_segmentation_matches_viterbi():
    words = ["x" * 513, "", "▁ab", "x" * 512, "▁" + "ab" * 700]
    words += [
        "".join(Random(seed).choices([*PIECE_SCORES, *"éx漢😀\n"], k=900))
        for seed in range(10)
    ]
    counts, scores = segment(words, UnigramModel(PIECE_SCORES))
    assert (counts[0], scores[0]) == (171, -171)
    assert list(zip(counts, scores, strict=True)) == [
        viterbi(word, PIECE_SCORES, -8 - UNKNOWN_PENALTY) for word in words
    ]


def test_shared_prefix_is_scored_once(monkeypatch):
    batch_sizes, original_step = [], UnigramModel.step
    monkeypatch.setattr(
        UnigramModel,
        "step",
        lambda *args: batch_sizes.append(len(args[1])) or original_step(*args),
    )
    segment(["q" * 100 + suffix for suffix in "0123456789"], UnigramModel(PIECE_SCORES))
    assert batch_sizes == [1] * 100 + [10]


def test_sample_counts_match_viterbi_and_approximate_sentencepiece(
    spark, sample_dir, sample_table
):
    path = tokenizer_file(jobs.COUNTING_TOKENIZER)
    texts = [
        doc["text"]
        for doc in sorted(sample_table("documents"), key=lambda doc: doc["doc_id"])
    ]
    rows = sorted(jobs.token_counts(spark, sample_dir).collect())
    assert [(row.n_pre_tokens, row.n_tokens) for row in rows] == reference_token_counts(
        texts, read_pieces(path)
    )
    sentencepiece_total = sum(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=path).encode(
                texts, num_threads=1
            ),
        )
    )
    assert sum(row.n_tokens for row in rows) == pytest.approx(
        sentencepiece_total, rel=0.05
    )


def test_handles_edge_case_rows_and_overwrites_conflicting_columns(odd_docs):
    rows = count_tokens(odd_docs, UnigramModel(PIECE_SCORES)).collect()
    expected = reference_token_counts(
        [row[1] for row in make_edge_case_rows()], PIECE_SCORES
    )
    assert Counter((row.n_pre_tokens, row.n_tokens) for row in rows) == Counter(
        expected
    )
    assert all((row.log_probability < 0) == bool(row.text) for row in rows)


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs, UnigramModel(PIECE_SCORES)).collect() == []
