"""Parsing and validation of delivered lines, given as ``(folder, file_name, byte_offset, line_text)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.errors import MalformedDeliveryError
from reelrank.functions.lines import (
    DELIVERY_FILES,
    MOVIES_FILE,
    RATINGS_FILE,
    is_header,
    movie_record,
    rating_record,
)
from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import FILE_KEY_COLUMNS, add_line_numbers
from reelrank.sources.scratch import materialize

REPORT_COLUMNS = [
    *FILE_KEY_COLUMNS,
    "status",
    "n_lines",
    "n_malformed",
    "first_bad_line",
    "first_bad_text",
    "folder_accepted",
]


def filter_by_file_name(lines: DataFrame, *file_names: str) -> DataFrame:
    """Keep the lines of the files with exactly these names."""
    return lines.filter(F.col("file_name").isin(*file_names))


def filter_by_file_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    """Keep the lines of each folder's top-level files whose names end in ``suffix`` (case-sensitive)."""
    return lines.filter(
        F.col("file_name").endswith(suffix) & ~F.col("file_name").contains("/")
    )


def with_row_key(lines: DataFrame) -> DataFrame:
    """Add the storage key ``row_key``: the 1-based line number within each file."""
    return add_line_numbers(lines, "row_key")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``movie_id`` and ``rating``, all null unless the line is ``well_formed``."""
    return _unpack_record(lines, rating_record(F.col("line_text")))


def parse_movies(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Add ``movie_id``, ``title`` and ``title_cut``, all null unless the line is ``well_formed``."""
    return _unpack_record(lines, movie_record(F.col("line_text"), quoted))


def with_status(parsed: DataFrame) -> DataFrame:
    """Add a ``status`` of ``ok``, ``header`` or ``malformed`` to each numbered and parsed line."""
    status = (
        F.when(F.col("well_formed"), "ok")
        .when(_is_header(), "header")
        .otherwise("malformed")
    )
    return parsed.withColumn("status", status)


def clear_parsed_text(parsed: DataFrame) -> DataFrame:
    """Keep ``line_text`` only where parsing failed, to avoid storing a line both raw and parsed."""
    return parsed.withColumn(
        "line_text", F.when(~F.col("well_formed"), F.col("line_text"))
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header line of each ratings and movies file that has one."""
    return add_line_numbers(lines).filter(~_is_header()).drop("line_number")


def check_deliveries(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Validate the ratings and movies files of every folder, returning one row per file.

    A file is ``ok``, ``missing`` or ``malformed``, and a folder is accepted unless either file is
    malformed. The first malformed line is located by counting the lines up to it, which avoids shuffling them.
    """
    line = F.col("line_text")
    offset = F.col("byte_offset")
    record_exprs = {
        RATINGS_FILE: rating_record(line),
        MOVIES_FILE: movie_record(line, quoted),
    }
    is_malformed = F.coalesce(
        *(
            F.when(F.col("file_name") == name, record.isNull())
            for name, record in record_exprs.items()
        )
    )

    def build_file_stats(file_name: str) -> Column:
        in_file = F.col("file_name") == file_name
        bad_offset = F.when(in_file, F.col("bad_offset"))
        return F.struct(
            F.lit(file_name).alias("file_name"),
            F.count_if(in_file).alias("n_lines"),
            F.count(bad_offset).alias("n_malformed"),
            F.min(bad_offset).alias("bad_offset"),
        )

    file_stats = materialize(
        lines.withColumn("bad_offset", F.when(is_malformed, offset))
        .groupBy("folder")
        .agg(
            F.array(*map(build_file_stats, record_exprs)).alias("files"),
            (F.count("bad_offset") == 0).alias("folder_accepted"),
        )
        .select("folder", "folder_accepted", F.inline("files"))
    )
    first_bad_lines = (
        join_lookup(
            filter_by_file_name(lines, *record_exprs),
            file_stats.select(*FILE_KEY_COLUMNS, "bad_offset").dropna(),
            FILE_KEY_COLUMNS,
        )
        .filter(offset <= F.col("bad_offset"))
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("first_bad_line"),
            F.collect_list(F.when(offset == F.col("bad_offset"), line))[0].alias(
                "first_bad_text"
            ),
        )
    )
    return (
        file_stats.join(first_bad_lines, FILE_KEY_COLUMNS, "left")
        .withColumn("status", _file_status())
        .select(*REPORT_COLUMNS)
    )


def parse_delivery_records(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Parse the ratings and movies files once into typed records, add ``row_key``, and materialize the result.

    Only malformed lines keep their raw text, as ``bad_text``.
    """
    line = F.col("line_text")
    file_name = F.col("file_name")
    parsed = filter_by_file_name(lines, *DELIVERY_FILES).select(
        "*",
        F.when(file_name == RATINGS_FILE, rating_record(line)).alias("as_rating"),
        F.when(file_name == MOVIES_FILE, movie_record(line, quoted)).alias("as_movie"),
    )
    records = parsed.select(
        *FILE_KEY_COLUMNS,
        "byte_offset",
        "as_rating.user_id",
        F.coalesce("as_rating.movie_id", "as_movie.movie_id").alias("movie_id"),
        "as_rating.rating",
        "as_movie.title",
        F.when(F.col("as_rating").isNull() & F.col("as_movie").isNull(), line).alias(
            "bad_text"
        ),
    )
    return materialize(with_row_key(records).drop("byte_offset"))


def check_records(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate like :func:`check_deliveries`, adding a ``checksum`` per file.

    ``records`` is the output of :func:`parse_delivery_records` for ``lines``.
    """
    file_totals = records.groupBy(*FILE_KEY_COLUMNS).agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(
            F.xxhash64("row_key", "user_id", "movie_id", "rating", "title")
        ).alias("checksum"),
    )
    bad_records = records.filter("bad_text IS NOT NULL").select(
        *FILE_KEY_COLUMNS, F.struct("row_key", "bad_text").alias("bad")
    )
    expected_files = (
        lines.select("folder")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(list(DELIVERY_FILES))))
    )
    combined = file_totals.unionByName(
        bad_records, allowMissingColumns=True
    ).unionByName(expected_files, allowMissingColumns=True)
    file_stats = combined.groupBy(*FILE_KEY_COLUMNS).agg(
        F.zeroifnull(F.sum("n_lines")).alias("n_lines"),
        F.count("bad").alias("n_malformed"),
        F.min("bad")["row_key"].alias("first_bad_line"),
        F.min("bad")["bad_text"].alias("first_bad_text"),
        F.max("checksum").alias("checksum"),
    )
    is_accepted = F.max("n_malformed").over(Window.partitionBy("folder")) == 0
    return materialize(
        file_stats.withColumns(
            {"status": _file_status(), "folder_accepted": is_accepted}
        )
    )


def select_files_to_load(
    report: DataFrame, loaded_files: DataFrame, replace: bool
) -> DataFrame:
    """Select the accepted files in a :func:`check_records` report that would change the loaded data.

    Like the result, ``loaded_files`` has one row per file: ``n_rows`` is its row count in the table, and
    ``key_offset`` shifts its row keys above those of all previously loaded files.
    """
    previous = loaded_files.selectExpr(
        *FILE_KEY_COLUMNS,
        "checksum AS old_checksum",
        "n_rows AS old_rows",
        "key_offset + n_lines AS top",
    )
    file_name_window = Window.partitionBy("file_name")
    joined = report.join(previous, FILE_KEY_COLUMNS, "full").withColumn(
        "last_key", F.zeroifnull(F.max("top").over(file_name_window))
    )
    n_rows = F.col("n_lines") if replace else F.greatest("n_lines", "old_rows")
    has_new_content = (F.col("status") == "ok") & ~F.col("checksum").eqNullSafe(
        F.col("old_checksum")
    )
    key_offset = (
        F.col("last_key")
        + F.sum("n_lines").over(file_name_window.orderBy("folder"))
        - F.col("n_lines")
    )
    return joined.filter(
        F.col("folder_accepted") & (has_new_content | (n_rows < F.col("old_rows")))
    ).select(
        *FILE_KEY_COLUMNS,
        "checksum",
        "n_lines",
        n_rows.alias("n_rows"),
        key_offset.alias("key_offset"),
        F.col("old_rows").isNotNull().alias("redelivered"),
    )


def require_complete(report: DataFrame) -> None:
    """Raise on the first missing or malformed file in a :func:`check_deliveries` report."""
    failure = report.filter(F.col("status") != "ok").orderBy(*FILE_KEY_COLUMNS).first()
    if failure is None:
        return
    path = f"{failure.folder}/{failure.file_name}"
    if failure.status == "missing":
        raise FileNotFoundError(f"{path} is missing or empty.")
    raise MalformedDeliveryError(
        f"Line {failure.first_bad_line} of {path} is malformed: {failure.first_bad_text!r}"
    )


def filter_accepted_records(
    records: DataFrame, report: DataFrame, file_name: str
) -> DataFrame:
    """Keep the records from files named ``file_name`` in folders accepted by :func:`check_records`."""
    accepted_folders = (
        filter_by_file_name(report, file_name)
        .filter("folder_accepted")
        .select("folder")
    )
    return join_lookup(
        filter_by_file_name(records, file_name), accepted_folders, "folder", "left_semi"
    )


def _file_status() -> Column:
    return (
        F.when(F.col("n_lines") == 0, "missing")
        .when(F.col("n_malformed") > 0, "malformed")
        .otherwise("ok")
    )


def _unpack_record(lines: DataFrame, record: Column) -> DataFrame:
    parsed = lines.withColumn("_record", record)
    return parsed.select(
        *lines.columns, "_record.*", F.col("_record").isNotNull().alias("well_formed")
    )


def _is_header() -> Column:
    return is_header(F.col("file_name"), F.col("line_number"), F.col("line_text"))
