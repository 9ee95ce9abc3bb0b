"""Run streaming queries with exactly-once table writes."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelrank.errors import CheckpointMismatchError
from reelrank.sources import filesystem
from reelrank.sources.scratch import materialize, is_local_mode, scratch_scope
from reelrank.sources.tables import Commit, Store

# Redeliveries can be arbitrarily late, so ids are deduplicated without a watermark. RocksDB keeps that
# unbounded state on disk rather than on the heap. Explicit session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = Lock()


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    store: Store,
    name: str,
    poll_seconds: int | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and a commit label for its writes, until the query terminates.

    After a failure, Spark replays the unfinished batch with the same label, and tables skip any
    writes already committed. The batch is materialized first, so ``handler`` can reuse it without
    re-executing the stream's stateful operators.

    Labels include the query id from the checkpoint. Tables written under a different checkpoint are
    rejected, because there is no way to tell which input they already contain.
    """
    spark = stream.sparkSession
    checkpoint = f"{store.folder}/checkpoints/{name}"
    expected_prefix = f"{name}-{_read_checkpoint_id(spark, checkpoint)}-"
    for marker in filesystem.glob(
        spark, f"{filesystem.escape_glob(store.folder)}/*/commits/*.{name}-*-0.*"
    ):
        if not Commit.parse(marker.name).label.startswith(expected_prefix):
            table_path = marker.path.rpartition("/commits/")[0]
            raise CheckpointMismatchError(
                f"{table_path} was not written under {checkpoint}. Restore its checkpoint, or use a new output folder."
            )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(
                materialize(batch, session=spark),
                f"{name}-{_read_checkpoint_id(spark, checkpoint)}-{batch_id}",
            )

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    with _use_state_store_conf(spark):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_checkpoint_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the query id from the checkpoint metadata, or None if the query has never started."""
    path = f"{checkpoint}/metadata"
    return (
        json.loads(filesystem.read_text_file(spark, path))["id"]
        if filesystem.exists(spark, path)
        else None
    )


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a starting query copies the session configuration."""
    settings = dict(STATE_STORE_CONF)
    if is_local_mode(spark):
        # AQE never coalesces streaming state partitions, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
