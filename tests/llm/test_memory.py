from reelrank.llm.memory import (
    BATCH_BYTES_SETTING,
    batch_size_scope,
    limit_text_batches,
)
from reelrank.llm.words import SLICE_BYTES


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    limit_text_batches(session)
    texts_df = session.range(16, numPartitions=1).selectExpr(
        f"repeat('x', {SLICE_BYTES // 4}) AS text"
    )
    first_rows_df = texts_df.mapInArrow(
        lambda batches: (batch.slice(0, 1) for batch in batches), texts_df.schema
    )
    assert first_rows_df.count() == 4


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    limit_text_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"


def test_resets_batch_size_on_scope_exit(spark):
    session = spark.newSession()
    with batch_size_scope(session):
        limit_text_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING, None) is None
