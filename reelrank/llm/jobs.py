"""Jobs that each run one corpus operator, with production settings, on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import read_documents, read_table, tokenizer_file
from reelrank.llm.line_chunks import remove_repeated_chunks
from reelrank.llm.mixing import Mixture, mix_sources
from reelrank.llm.near_duplicates import near_duplicate_groups
from reelrank.llm.neighbours import nearest_neighbours
from reelrank.llm.packing import pack_documents, explode_sequences
from reelrank.llm.quality import evaluate_quality
from reelrank.llm.token_counts import UnigramModel, count_tokens, read_pieces
from reelrank.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    held_out,
)
from reelrank.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

# Vocabulary files for sequence packing and token counting, and the end-of-document token id.
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2

# The crawl's allow and block rules, by domain and path.
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Weights cycled over the sources, mixture size relative to the corpus, and maximum epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2


def pack_default_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4096 tokens."""
    return pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )


def fit_default_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out the texts and labels of one of five folds."""
    return fit_toxicity(docs.filter(~held_out()), labels.filter(~held_out()))


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Mix the sources with weights 5, 2, 1, ... to 1.5 times the corpus size, with at most two epochs per source."""
    return mix_sources(docs, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's position and token id checksum."""
    pieces = explode_sequences(
        pack_default_sequences(read_documents(spark, data_dir), tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those that were held out of training."""
    docs = read_documents(spark, data_dir)
    model = fit_default_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked based on its URL."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), k
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85
) -> DataFrame:
    """Assign every document to a near-duplicate group, and identify the document to keep in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, threshold
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, keep_first: bool = True
) -> DataFrame:
    """Return every document's text without the multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(read_documents(spark, data_dir), keep_first)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to their target weights, and report the number of words sampled from each document."""
    usage = build_default_mixture(read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document as kept or rejected based on its word counts and compression ratio."""
    return evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Count the tokens in every document using a unigram model."""
    model = UnigramModel(read_pieces(tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)))
    return count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    ).drop("text")


JOBS = (
    packed_pieces,
    toxicity_scores,
    url_verdicts,
    embedding_neighbours,
    near_duplicates,
    deduplicated_lines,
    source_mix,
    quality_verdicts,
    token_counts,
)
