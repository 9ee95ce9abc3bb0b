import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import jobs
from reelrank.llm.corpus import tokenizer_file
from reelrank.llm.encoding import TextEncoder
from reelrank.llm.packing import OpenWindows, Piece, pack_documents, explode_sequences
from tests.llm.corpora import make_edge_case_rows, generate_text, create_texts_df


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.END_ID,
    ]


@pytest.fixture(scope="module")
def word_encoder(path):
    return TextEncoder(Tokenizer.from_file(path).to_str())


def make_pieces(sizes):
    return [
        Piece(index, 0, size, np.zeros(size, "<u4")) for index, size in enumerate(sizes)
    ]


def get_piece_lengths(windows):
    return [[len(piece.ids) for piece in window] for window in windows]


def test_uses_best_fit_and_closes_fullest_window_when_none_fits():
    windows = OpenWindows(count=2, size=10, max_padding=10)
    assert get_piece_lengths(windows.pack(make_pieces([5, 7, 2, 6]))) == [[7, 2]]
    assert get_piece_lengths(windows.leftovers()) == [[5], [6]]


def test_splits_document_to_avoid_exceeding_max_padding():
    windows = OpenWindows(count=2, size=10, max_padding=1)
    assert get_piece_lengths(windows.pack(make_pieces([6, 6, 6]))) == [[6, 4]]
    assert get_piece_lengths(windows.leftovers()) == [[6, 2]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 4), st.integers(0, 20))
def test_packing_preserves_token_count_with_bounded_padding(
    sizes, n_windows, max_padding
):
    windows = OpenWindows(n_windows, 20, max_padding)
    closed_sizes = [
        sum(window) for window in get_piece_lengths(windows.pack(make_pieces(sizes)))
    ]
    assert all(20 - max_padding <= size <= 20 for size in closed_sizes)
    assert len(windows.leftovers()) <= n_windows
    assert sum(closed_sizes) + sum(
        map(sum, get_piece_lengths(windows.leftovers()))
    ) == sum(sizes)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr("reelrank.llm.encoding.REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer.to_str())
    texts = [row[1] or "" for row in make_edge_case_rows()] + [
        "ΟΔΟΣ İs it's a<|endoftext|>b \u0301a 's 12,5\x85x"
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.by_word == by_word
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert [ids.tolist() for ids in encoder.encode(pa.array(["", " "[:by_word]]))] == [
        [],
        [],
    ]


@settings(deadline=None)
@given(
    st.text(
        st.characters(max_codepoint=0x3FF) | st.sampled_from(" .,!'sS"), max_size=30
    )
)
def test_encoder_matches_tokenizer_on_random_unicode_text(word_encoder, ids_of, text):
    assert [*word_encoder.encode(pa.array([text]))[0], jobs.END_ID] == ids_of(text)


def test_packs_sample_data_losslessly_with_minimal_padding(
    spark, sample_dir, sample_table, ids_of
):
    expected = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in sample_table("documents")
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(tokens_per_sequence.values()) <= 4096
    assert sum(tokens_per_sequence.values()) > 0.99 * 4096 * len(tokens_per_sequence)


def test_merges_partial_windows_across_partitions(spark, path):
    docs_df = create_texts_df(
        spark, [generate_text(seed, 20) for seed in range(12)]
    ).repartition(6)
    [sequence] = pack_documents(docs_df, path, jobs.END_ID).collect()
    assert sorted(piece.doc_id for piece in sequence.pieces) == list(range(12))


def test_packs_each_token_of_edge_case_rows_exactly_once(odd_docs, path, ids_of):
    pieces = explode_sequences(
        pack_documents(odd_docs, path, jobs.END_ID, 256, open_windows=2)
    ).collect()
    packed = Counter(
        (piece.doc_id, *entry)
        for piece in pieces
        for entry in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    assert packed == Counter(
        (row[0], *entry)
        for row in make_edge_case_rows()
        for entry in enumerate(ids_of(row[1]))
    )


def test_empty_input_returns_no_sequences(no_docs, path):
    assert pack_documents(no_docs, path, jobs.END_ID).collect() == []
