"""Small synthetic text corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.literals import create_literal_df

SYLLABLES = "ba ko mi ru te lan vos pre ndi ség ül qua zo fen".split()
DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "key row start size score kept target draw node label count n_tokens spans verdict".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, unusual whitespace, duplicate ids and rows."""
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "word"),
        (5, "Two WORDS"),
        (6, "two\nwords\n"),
        (7, "no\u00a0break\u2003space \x1c Éclair éclair 😀 漢字 e\u0301 \x00"),
        (8, generate_text(8, 60_000)),
        (9, "x" * 30_000),
        (10, generate_text(10, 120)),
        (10, generate_text(10, 120)),
        (10, generate_text(11, 120)),
        (None, generate_text(12, 120)),
        (None, None),
        (-(2**63), generate_text(13, 70)),
        (2**63 - 1, generate_text(13, 70)),
    ]
    sources = ["web", None, "", "books"]
    return [
        (
            doc_id,
            text,
            "en" if doc_id else None,
            sources[len(text or "") % 4],
            None if text is None else len(text),
        )
        for doc_id, text in texts
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame coalesced to three partitions, with extra columns to test name collisions."""
    extra_schema = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    extended_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_literal_df(
        spark, extended_rows, f"{DOCUMENT_COLUMNS}, {extra_schema}"
    ).coalesce(3)
