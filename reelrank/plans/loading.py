"""Jobs that ingest delivered files, events and tags into typed, persistent tables.

For jobs that read raw lines, ``data_dir`` may be a location containing the ``csv_lines`` table, a folder
of CSV files, or a glob such as ``deliveries/*`` that matches multiple folders.
"""

import logging
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.functions.lines import DELIVERY_FILES, MOVIES_FILE, RATINGS_FILE
from reelrank.sources.catalog import publish_table
from reelrank.sources.dataset import SCHEMAS, Dataset
from reelrank.sources.external import TableSource
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.tables import FIRST_RUN, Store, Table

log = logging.getLogger(__name__)

CURRENT_RATINGS_SCHEMA = f"{ops.LATEST_EVENTS_SCHEMA}, stored_rating double"
LOAD_LOG_SCHEMA = (
    "folder string, file_name string, checksum bigint, n_lines bigint, n_rows bigint, key_offset bigint, "
    "redelivered boolean, load string"
)

FILE_NAME_BY_TABLE = {"ratings": RATINGS_FILE, "movies": MOVIES_FILE}

# Up to this many redelivered folders, readers filter out stale rows by folder name. Above it, the table is rewritten.
MAX_AMENDED_FOLDERS = 1000


def ingest_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    header: bool = False,
    quoted: bool = True,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Load each delivered folder into the ``ratings`` and ``movies`` tables, keyed by folder and line number.

    A malformed line in either file rejects the whole folder; ``load_report`` records the folder and reason.
    ``header`` allows files to start with a header line. ``strict`` fails on a rejected folder or a missing
    file before any row is loaded. A redelivered folder is upserted by key, and ``replace`` also deletes
    its rows that are absent from the new files.

    Loads are incremental: only new or changed files are written, so reading a table remains a plain scan.
    The ``load_key`` column orders rows across all loads, and downstream jobs use it as their ``row_key``.
    """
    lines = Dataset(spark, data_dir).deliveries
    lines = ops.drop_headers(lines) if header else lines
    ratings, movies = load_deliveries(
        lines, Store(spark, output_dir), quoted=quoted, strict=strict, replace=replace
    )
    return _union_ratings_and_movies(ratings, movies).select(
        "folder", "table_name", "row_key", *ops.RATING_COLUMNS, "title"
    )


def load_deliveries(
    lines: DataFrame,
    store: Store,
    *,
    quoted: bool = True,
    strict: bool = False,
    replace: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load ``lines`` as described in :func:`ingest_dataset` and return the stored ratings and movies."""
    with scratch_scope(store.spark):
        records, report = _parse_and_validate(lines, store, quoted)
        if strict:
            ops.require_complete(report)
        tables = _get_delivery_tables(store)
        load_log = store.table("loaded_files", LOAD_LOG_SCHEMA)
        load_id = uuid4().hex
        load_log.append(
            ops.select_files_to_load(report, loaded_files(store), replace).withColumn(
                "load", F.lit(load_id)
            )
        )
        for file_name, table in tables.items():
            pending_files = ops.filter_by_file_name(load_log.read(), file_name).filter(
                F.col("load") == load_id
            )
            _write_pending_files(
                ops.filter_by_file_name(records, file_name),
                pending_files,
                table,
                load_id,
            )
    return tuple(table.read() for table in tables.values())


def loaded_files(store: Store) -> DataFrame:
    """Return the latest committed load log entry for each file.

    An entry is logged before its rows are written, and is considered committed only once the target
    table has a commit labelled with the same load id.
    """
    load_log = store.table("loaded_files", LOAD_LOG_SCHEMA)
    if not load_log.commits:
        return load_log.read()
    committed_conditions = [
        F.when(
            F.col("file_name") == file_name,
            F.col("load").isin([commit.label for commit in table.commits]),
        )
        for file_name, table in _get_delivery_tables(store).items()
    ]
    newest_first = [F.desc("key_offset"), F.desc("n_lines")]
    return ops.first_per_group(
        load_log.read().filter(F.coalesce(*committed_conditions)),
        ["folder", "file_name"],
        newest_first,
    )


def reload_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries by row key into copies of the stored ``ratings`` and ``movies``.

    Row keys restart in each file and folders are applied in name order, so each key takes its row from
    the last accepted folder that contains it. Rows are deduplicated first, so each key is written once.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    records, report = _parse_and_validate(dataset.deliveries, store)
    stored_dfs = []
    for name in FILE_NAME_BY_TABLE:
        table = store.table(name, f"{SCHEMAS[name]}, folder string", ["row_key"])
        table.replace(dataset.table(name).withColumn("folder", F.lit(None)), FIRST_RUN)
        table.upsert(_get_latest_per_key(records, report, name))
        stored_dfs.append(table.read())
    return _union_ratings_and_movies(*stored_dfs).select(
        "table_name", "row_key", *ops.RATING_COLUMNS, "title", "folder"
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ratings_name: str = "published_ratings",
    movies_name: str = "published_movies",
) -> DataFrame:
    """Publish fresh copies of ``ratings`` and ``movies`` as catalog tables, then upsert the deliveries by key.

    Upserts follow the same rules as ``reload_dataset``. Both tables are fully written before either catalog
    entry is updated, so readers never see a partially loaded table. Returns a per-movie overview for each
    ``stage`` (before and after the load), read by table name from a separate session.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    tables = {
        name: store.table(f"named_{name}", SCHEMAS[name]) for name in FILE_NAME_BY_TABLE
    }

    def publish_and_snapshot(stage: str) -> DataFrame:
        publish_table(tables["ratings"], ratings_name)
        publish_table(tables["movies"], movies_name)
        reader_session = spark.newSession()
        overview = ops.movie_overview(
            reader_session.table(ratings_name), reader_session.table(movies_name)
        )
        return materialize(
            overview.select(F.lit(stage).alias("stage"), "*"), session=spark
        )

    records, report = _parse_and_validate(dataset.deliveries, store)
    for name, table in tables.items():
        table.replace(dataset.table(name))
    before_snapshot = publish_and_snapshot("before")
    for name, table in tables.items():
        updates = _get_latest_per_key(records, report, name).select(*table.columns)
        table.replace(
            table.read().join(updates, "row_key", "left_anti").unionByName(updates)
        )
    return before_snapshot.unionByName(publish_and_snapshot("after"))


def import_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the typed ``ratings`` and ``movies`` tables from any two Spark data sources.

    Each source is a ``TableSource``, or a JSON object with its ``table``, ``location``, ``format``, ``options``
    and ``fields``. A missing field, or a value incompatible with its column type, fails before any write.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    source_dfs = {"ratings": dataset.ratings, "movies": dataset.movies}
    for df in source_dfs.values():
        df.write.format("noop").mode("append").save()
    stored_dfs = [store.publish(name, df) for name, df in source_dfs.items()]
    return _union_ratings_and_movies(*stored_dfs).select(
        "table_name", "row_key", *ops.RATING_COLUMNS, "title"
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deliveries without loading, reporting rejected folders, missing files and the first malformed line."""
    return ops.check_deliveries(Dataset(spark, data_dir).deliveries)


def read_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every line of the delivered rating files, writing malformed lines to ``malformed_ratings``."""
    lines = Dataset(spark, data_dir).delivered_file(RATINGS_FILE)
    parsed = materialize(
        ops.clear_parsed_text(
            ops.with_status(ops.parse_ratings(ops.add_line_numbers(lines)))
        )
    )
    malformed = parsed.filter(F.col("status") == "malformed").select(
        "folder", "line_number", "line_text"
    )
    Store(spark, output_dir).publish("malformed_ratings", malformed)
    return parsed.select("folder", "line_number", "status", *ops.RATING_COLUMNS)


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered movie files, returning each title both unquoted and truncated at its first comma."""
    lines = Dataset(spark, data_dir).delivered_file(MOVIES_FILE)
    parsed = ops.with_status(ops.parse_movies(ops.add_line_numbers(lines)))
    return parsed.select(
        "folder", "line_number", "status", "movie_id", "title", "title_cut"
    )


def scan_by_suffix(
    spark: SparkSession, data_dir: str, *, suffix: str = ".csv"
) -> DataFrame:
    """Read numbered lines from the files directly in each folder whose names end in ``suffix``."""
    lines = ops.filter_by_file_suffix(Dataset(spark, data_dir).lines(suffix), suffix)
    return ops.add_line_numbers(lines).select(
        "folder", "file_name", "line_number", "line_text"
    )


def with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered rating and movie line with its row key, to trace stored rows back to their source."""
    lines = ops.filter_by_file_name(
        Dataset(spark, data_dir).deliveries, *DELIVERY_FILES
    )
    return ops.with_row_key(lines).select("folder", "file_name", "row_key", "line_text")


def append_delivered_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all valid rating lines to a copy of ``ratings`` with new, consecutive row keys, and return those rows.

    Each row stores its source folder and byte offset, so a rerun skips lines that are already loaded.
    Malformed lines are written to ``rejected_rating_lines`` and are not assigned a key.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    source_key_columns = ["folder", "byte_offset"]
    parsed = ops.parse_ratings(dataset.delivered_file(RATINGS_FILE))
    store.put_rows(
        "rejected_rating_lines",
        parsed.filter("NOT well_formed").select(*source_key_columns, "line_text"),
        source_key_columns,
    )
    table = store.table(
        "ratings", f"{SCHEMAS['ratings']}, folder string, byte_offset bigint"
    )
    table.replace(
        dataset.ratings.withColumns(dict.fromkeys(source_key_columns, F.lit(None))),
        FIRST_RUN,
    )
    is_from_delivery = F.col("folder").isNotNull()
    max_row_key = table.read().agg(F.max("row_key")).first()[0] or 0
    new_ratings = parsed.filter("well_formed").join(
        table.read().filter(is_from_delivery), source_key_columns, "left_anti"
    )
    table.append(
        ops.add_row_numbers(
            new_ratings.select(*source_key_columns, *ops.RATING_COLUMNS),
            source_key_columns,
            "row_key",
            first=max_row_key + 1,
        )
    )
    return table.read().filter(is_from_delivery).drop("byte_offset")


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rating events into ``current_ratings``, which holds one rating per user and movie.

    The table is initialised from the stored ratings. Each row tracks its source event and is updated only
    by newer events, so the merge is idempotent and a feed can be applied in batches in any order.
    """
    dataset = Dataset(spark, data_dir)
    table = Store(spark, output_dir).table(
        "current_ratings", CURRENT_RATINGS_SCHEMA, ops.RATING_KEY_COLUMNS
    )
    initial_columns = {
        "event_id": F.lit(None),
        "effective_at": F.lit(None),
        "stored_rating": F.col("rating"),
    }
    table.replace(
        ops.get_latest_stored_ratings(dataset.ratings).withColumns(initial_columns),
        FIRST_RUN,
    )
    table.upsert(
        ops.get_events_to_upsert(ops.filter_complete_events(dataset.feed), table.read())
    )
    previous_rating = F.col("stored_rating")
    change_kind = (
        F.when(previous_rating.isNull(), "inserted")
        .when(F.col("rating") != previous_rating, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *ops.RATING_COLUMNS,
        previous_rating.alias("previous_rating"),
        change_kind.alias("change_kind"),
    )


def load_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the typed ``tags`` table with the valid tag records, and write invalid ones to ``rejected_tags``."""
    records = Dataset(spark, data_dir).tags
    store = Store(spark, output_dir)
    store.publish("rejected_tags", ops.get_invalid_tags(records))
    return store.publish("tags", ops.get_valid_tags(records))


def put_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "ratings",
    folder: str = "",
) -> DataFrame:
    """Upsert one folder's valid lines into a copy of ``ratings`` or ``movies``, keyed by line number.

    ``folder`` defaults to the last folder, in name order, that contains the table's file. Existing rows whose
    key is past the end of the file or matches a malformed line are unchanged. Returns the whole table.
    """
    dataset = Dataset(spark, data_dir)
    lines = dataset.delivered_file(FILE_NAME_BY_TABLE[table])
    records = ops.parse_delivery_records(
        lines.filter(
            F.col("folder") == (folder or lines.agg(F.max("folder")).first()[0])
        )
    )
    target_table = Store(spark, output_dir).table(table, SCHEMAS[table], ["row_key"])
    target_table.replace(dataset.table(table), FIRST_RUN)
    target_table.upsert(records.filter("bad_text IS NULL"))
    return target_table.read()


def scan_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "ratings",
    format: str = "",
    options: Mapping[str, str] | None = None,
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole input table by name, using its declared schema.

    If ``format`` is set, ``data_dir`` points to the table itself and is read with that data source and
    ``options``. ``fields`` then maps column names to source field names where they differ.
    """
    source = (
        TableSource(table, data_dir, format, options or {}, fields or {})
        if format
        else data_dir
    )
    return Dataset(spark, source).table(table)


def _get_delivery_tables(store: Store) -> dict[str, Table]:
    return {
        file_name: store.table(name, f"folder string, {SCHEMAS[name]}, load_key bigint")
        for name, file_name in FILE_NAME_BY_TABLE.items()
    }


def _write_pending_files(
    records: DataFrame, pending_files: DataFrame, table: Table, load_id: str
) -> None:
    """Write the records of the pending files, rewriting each redelivered folder with its new and retained rows."""
    new_rows = ops.join_lookup(
        records, pending_files.select("folder", "key_offset"), "folder"
    )
    new_rows = new_rows.withColumn(
        "load_key", F.col("key_offset") + F.col("row_key")
    ).select(*table.columns)
    redelivered_files = pending_files.filter("redelivered").select(
        "folder", "n_lines", "n_rows"
    )
    redelivered_folders = (
        [
            row.folder
            for row in redelivered_files.limit(MAX_AMENDED_FOLDERS + 1).collect()
        ]
        if table.commits
        else []
    )

    def union_with_retained_rows(existing_rows: DataFrame) -> DataFrame:
        retain_condition = "n_lines IS NULL OR row_key > n_lines AND row_key <= n_rows"
        return new_rows.unionByName(
            ops.join_lookup(existing_rows, redelivered_files, "folder", "left")
            .filter(retain_condition)
            .select(*table.columns)
        )

    if not redelivered_folders:
        table.append(new_rows, load_id)
    elif len(redelivered_folders) <= MAX_AMENDED_FOLDERS:
        table.amend(
            union_with_retained_rows(
                table.read().filter(F.col("folder").isin(redelivered_folders))
            ),
            "folder",
            redelivered_folders,
            load_id,
        )
    else:
        table.replace(union_with_retained_rows(table.read()), load_id)


def _get_latest_per_key(records: DataFrame, report: DataFrame, table: str) -> DataFrame:
    accepted_records = ops.filter_accepted_records(
        records, report, FILE_NAME_BY_TABLE[table]
    )
    return ops.first_per_group(accepted_records, ["row_key"], [F.desc("folder")])


def _parse_and_validate(
    lines: DataFrame, store: Store, quoted: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records and a per-file validation report, which is saved to ``load_report`` before any load."""
    records = ops.parse_delivery_records(lines, quoted)
    report = ops.check_records(records, lines)
    store.put_rows(
        "load_report", report.select(*ops.REPORT_COLUMNS), ["folder", "file_name"]
    )
    is_rejected = ~F.col("folder_accepted") & (F.col("file_name") == RATINGS_FILE)
    n_rejected, n_missing = report.agg(
        F.count_if(is_rejected), F.count_if(F.col("status") == "missing")
    ).first()
    if n_rejected or n_missing:
        log.warning(
            "%d folders rejected, %d files missing; see %s/load_report",
            n_rejected,
            n_missing,
            store.folder,
        )
    return records, report


def _union_ratings_and_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    labelled_ratings = ratings.withColumn("table_name", F.lit("ratings"))
    return labelled_ratings.unionByName(
        movies.withColumn("table_name", F.lit("movies")), allowMissingColumns=True
    )


JOBS = (
    ingest_dataset,
    reload_dataset,
    publish_named_tables,
    import_tables,
    validate_deliveries,
    read_ratings_csv,
    read_movies_csv,
    scan_by_suffix,
    with_row_key,
    append_delivered_ratings,
    merge_rating_feed,
    load_tags,
    put_rows,
    scan_table,
)
