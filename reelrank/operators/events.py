"""Rating events: new ratings that may arrive late, duplicated or with missing fields.

Rows that share an ``event_id`` are exact duplicates. The first three functions also work on streams.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import can_broadcast
from reelrank.operators.ranking import first_per_group
from reelrank.operators.ratings import RATING_KEY_COLUMNS, is_complete_rating

LATEST_EVENTS_SCHEMA = "user_id bigint, movie_id bigint, rating double, event_id bigint, effective_at timestamp"


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, avoiding shuffle skew from heavily redelivered rows.

    Spark deduplicates before the shuffle in batch queries but not in streaming queries, so for streams
    each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates([key])


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep the events that have a user, a movie and a rating, and add ``effective_at``.

    ``effective_at`` is the event time (``rated_at``), falling back to the arrival time (``received_at``).
    """
    return events.filter(is_complete_rating()).withColumn(
        "effective_at", F.coalesce("rated_at", "received_at")
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Drop incomplete events and deduplicate by ``event_id``, regardless of how late duplicates arrive."""
    return filter_complete_events(
        deduplicate_by_key(events.filter(is_complete_rating()), "event_id")
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event by ``effective_at`` for each user and movie; ties go to the highest ``event_id``."""
    latest = first_per_group(
        events, RATING_KEY_COLUMNS, [F.desc("effective_at"), F.desc("event_id")]
    )
    return latest.select(*RATING_KEY_COLUMNS, "rating", "event_id", "effective_at")


def get_latest_stored_ratings(ratings: DataFrame) -> DataFrame:
    """Return the most recently loaded rating for each user and movie."""
    return ratings.groupBy(*RATING_KEY_COLUMNS).agg(
        F.max_by("rating", "row_key").alias("rating")
    )


def get_events_to_upsert(events: DataFrame, current: DataFrame) -> DataFrame:
    """Return each pair's latest event if the pair is new or the event is newer than its row in ``current``.

    A current row without an ``event_id`` counts as older than any event. Extra columns of ``current``
    are preserved.
    """
    version = F.struct("effective_at", "event_id")
    event_keys = events.select(*RATING_KEY_COLUMNS).distinct()
    if can_broadcast(event_keys):
        # Prefilter with a broadcast semi-join to avoid shuffling the whole table for a few events.
        current = current.join(F.broadcast(event_keys), RATING_KEY_COLUMNS, "left_semi")
    current_versions = current.withColumn(
        "_held", F.when(F.col("event_id").isNotNull(), version)
    )
    joined = get_latest_events(events).join(
        current_versions.drop("rating", "event_id", "effective_at"),
        RATING_KEY_COLUMNS,
        "left",
    )
    return joined.filter(F.col("_held").isNull() | (version > F.col("_held"))).drop(
        "_held"
    )
