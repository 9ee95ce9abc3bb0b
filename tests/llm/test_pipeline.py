from collections import Counter

import pytest

import corpus_pipeline
from reelrank.llm.packing import explode_sequences
from reelrank.sources.literals import create_literal_df
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline and returns each stage's input rows and the packed pieces."""

    def run_pipeline(rows, labels=()):
        docs = create_documents_df(spark, rows)
        stage_inputs = {}
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )

        def spy_on_stage(name, stage):
            def wrapper(spark, stage_docs, data_dir):
                assert stage_docs.dtypes == docs.dtypes
                stage_inputs[name] = stage_docs.collect()
                return stage(spark, stage_docs, data_dir)

            return name, wrapper

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        return (
            stage_inputs,
            explode_sequences(corpus_pipeline.run(spark, str(tmp_path))).collect(),
        )

    return run_pipeline


def test_each_stage_receives_previous_stage_output(run_on):
    passage = generate_text(1000, 360)
    original = generate_text(1001, 400)
    texts = [generate_text(seed, 200) for seed in range(60)] + [
        f"{generate_text(60, 600)}\n{passage}",
        original,
    ]
    rewrapped = generate_text(1001, 400, line_words=11)
    texts += [
        f"{generate_text(62, 600)}\n{passage}",
        texts[0],
        f"edited {rewrapped} twice",
    ]
    # Synthetic toxic examples.
    texts += [
        f"{generate_text(seed, 100)} you stupid idiot, pathetic scum"
        for seed in range(100, 110)
    ]
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3], len(text))
        for doc_id, text in enumerate(texts)
    ]

    stage_inputs, pieces = run_on(
        rows, [(doc_id, int(doc_id >= 65)) for doc_id in range(0, len(texts), 2)]
    )

    ids = {
        name: sorted(row.doc_id for row in docs) for name, docs in stage_inputs.items()
    }
    assert list(ids) == ["toxicity", "line_dedup", "near_dedup", "mixing", "packing"]
    assert (ids["line_dedup"], ids["near_dedup"], ids["mixing"]) == (
        [*range(65)],
        [*range(63), 64],
        [*range(63)],
    )
    assert [
        row.doc_id for row in stage_inputs["mixing"] if row.text != texts[row.doc_id]
    ] == [62]
    before, after = (
        Counter(row.source for row in stage_inputs[name] for _ in split_words(row.text))
        for name in list(ids)[3:]
    )
    assert after.total() == pytest.approx(1.5 * before.total(), abs=2)
    assert (after["a"], after["b"]) == pytest.approx(
        (2 * before["a"], 2 * after["c"]), abs=2
    )
    assert (
        sorted(piece.doc_id for piece in pieces if piece.start == 0) == ids["packing"]
    )


def test_shared_passage_is_deduplicated_regardless_of_document_similarity(run_on):
    texts, expected = [], []
    # The pairs have similarities of about 0.6, 0.7 and 0.9.
    for seed, n_prefix_words in enumerate((96, 60, 12)):
        passage = generate_text(seed, 300)
        first = generate_text(seed + 10, n_prefix_words)
        second = generate_text(seed + 20, n_prefix_words)
        texts += [f"{first}\n{passage}", f"{second}\n{passage}"]
        expected += [f"{first}\n{passage}", second]
    stage_inputs, _ = run_on(
        [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)]
    )
    assert [row.text for row in sorted(stage_inputs["mixing"])] == expected


def test_all_stages_handle_edge_case_rows(run_on):
    stage_inputs, pieces = run_on(make_edge_case_rows())
    assert [
        len(stage_inputs[name]) for name in ("line_dedup", "near_dedup", "mixing")
    ] == [16, 15, 13]
    assert sum(piece.start == 0 for piece in pieces) == len(stage_inputs["packing"]) > 0


def test_empty_input_returns_no_sequences(run_on):
    assert run_on([])[1] == []
