import base64
import random
from collections import Counter

from reelrank.llm import jobs
from reelrank.llm.quality import COUNT_COLUMNS, evaluate_quality
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_noise_text(n_words):
    """Generate synthetic Base85 text that resembles an encoded attachment."""
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(40)).decode() for _ in range(n_words)
    )


def test_sample_metrics_match_reference_and_high_quality_documents_are_kept(
    spark, sample_dir, sample_table
):
    rows = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc["doc_id"]: compute_expected_metrics(doc["text"])
        for doc in sample_table("documents")
    }
    high_quality_rows = [
        rows[label["doc_id"]] for label in sample_table("labels") if label["quality"]
    ]
    assert all(row.kept != row.base_failed for row in high_quality_rows)


def test_each_rule_reports_its_rejection_reason(spark):
    templated = " ".join(
        f"record_number_{number:06d}_status_unchanged" for number in range(400)
    )
    cases = [
        (generate_text(0, 50), None),
        (generate_text(0, 49), "few_words"),
        (f"{generate_text(1, 50)} {generate_text(2, 25)} {generate_text(2, 25)}", None),
        (
            f"{generate_text(1, 49)} {generate_text(2, 25)} {generate_text(2, 25)}",
            "repeated_words",
        ),
        (templated, "repetitive"),
        (generate_noise_text(100), "incompressible"),
        (
            f"{generate_text(3, 2000)} {templated} {generate_noise_text(200)}",
            "bad_chunks",
        ),
        (f"{generate_text(3, 2000)} {generate_noise_text(40)}", None),
    ]
    rows = sorted(
        evaluate_quality(create_texts_df(spark, [text for text, _ in cases])).collect()
    )
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for _, reason in cases
    ]
    assert rows[6].n_repetitive_chunks > 10 and rows[6].n_noisy_chunks > 8


def test_compression_ratio_thresholds_depend_on_document_length(spark):
    bands = [(100, 0.0, 1.0), (1000, 0.0, 1.0), (10_000, 0.0, 0.1)]
    rows = sorted(
        evaluate_quality(
            create_texts_df(spark, [generate_text(0, 100), generate_text(0, 2000)]),
            bands,
        ).collect()
    )
    assert [row.kept for row in rows] == [True, False] and rows[0].ratio > rows[1].ratio


def test_handles_edge_case_rows_and_overwrites_conflicting_columns(odd_docs):
    result = evaluate_quality(odd_docs)
    actual = Counter(
        map(tuple, result.select("doc_id", *COUNT_COLUMNS, "base_failed").collect())
    )
    assert actual == Counter(
        (row[0], *compute_expected_metrics(row[1])) for row in make_edge_case_rows()
    )
    assert set(
        result.filter("text IS NULL").select("ratio", "kept", "score").collect()
    ) == {(None, False, "score")}


def test_counts_overlapping_trigrams_and_duplicate_lines(spark):
    texts = ["a a a a", "a b c", "a b c", "x\n\n \n \nx\nx \nx\r", "#*$ a%&|<>b"]
    rows = sorted(
        evaluate_quality(create_texts_df(spark, texts))
        .select("doc_id", *COUNT_COLUMNS, "base_failed")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        compute_expected_metrics(text) for text in texts
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs).collect() == []
