"""Read the recommender's input tables by name, with explicit schemas."""

import json
from collections.abc import Iterable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources import files, filesystem
from reelrank.sources.external import TableSource, scan_table
from reelrank.sources.literals import create_literal_df
from reelrank.sources.tables import Store, Table

SCHEMAS = {
    "csv_lines": files.LINES_SCHEMA,
    "ratings": "row_key bigint, user_id bigint, movie_id bigint, rating double",
    "movies": "row_key bigint, movie_id bigint, title string",
    "user_factors": "user_id bigint, model_rank int, features array<float>",
    "movie_factors": "movie_id bigint, model_rank int, features array<float>",
    "new_user_ratings": "user_id bigint, movie_id bigint, rating int",
    "score_requests": "request_id bigint, user_id bigint, requested_at timestamp",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at string",
}

CATALOG_PREFIX = "catalog:"


class Dataset:
    """Input tables resolved from one or more locations, using the first location that contains each table.

    A location is ``catalog:<database>`` or a folder. Within a folder, a table resolves to ``<name>/`` as
    written by this library's jobs, falling back to the Parquet file or folder ``<name>.parquet``. One job's
    output folder can therefore be the next job's input. A :class:`TableSource`, or a JSON object of its
    fields, takes precedence over all locations. Properties are cached, so a job sees a consistent snapshot
    of each table across repeated accesses.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: str | TableSource | Sequence[str | TableSource],
    ):
        self.spark = spark
        entries = locations if isinstance(locations, list | tuple) else [locations]
        entries = [
            TableSource(**json.loads(entry)) if str(entry).startswith('{"') else entry
            for entry in entries
        ]
        self.sources = {
            entry.table: entry
            for entry in reversed(entries)
            if isinstance(entry, TableSource)
        }
        self.locations = [
            str(entry).rstrip("/")
            for entry in entries
            if not isinstance(entry, TableSource)
        ]

    def table(self, name: str, like: str | None = None) -> DataFrame:
        """Read the table ``name``, using the schema of the input table ``like`` if given."""
        schema, (storage_type, location) = SCHEMAS[like or name], self._require(name)
        if storage_type == "source":
            return self.sources[name].read(self.spark, schema)
        if storage_type == "parquet":
            return self.spark.read.schema(schema).parquet(
                filesystem.escape_glob(location)
            )
        df = (
            scan_table(self.spark, location)
            if storage_type == "catalog"
            else Table(self.spark, location).read()
        )
        if "load_key" in df.columns:
            # In loaded deliveries row_key is per file, but consumers expect it to increase with load order.
            df = df.withColumn("row_key", F.col("load_key"))
        return df.to(StructType.fromDDL(schema))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet or catalog table as a stream that picks up newly added files."""
        schema, (storage_type, location) = SCHEMAS[name], self._require(name)
        reader = self.spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if storage_type == "catalog":
            return reader.table(location).to(StructType.fromDDL(schema))
        if storage_type != "parquet":
            raise ValueError(
                f"{location} is neither a Parquet nor a catalog table, so it cannot be read as a stream."
            )
        # Use a glob pattern so the path can be either a single file or a folder.
        folder, _, file_name = location.rpartition("/")
        return reader.schema(schema).parquet(
            f"{filesystem.escape_glob(folder)}/{{{file_name}}}"
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("rating_feed")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("new_user_ratings")

    @cached_property
    def tags(self) -> DataFrame:
        return self.table("movie_tags")

    @cached_property
    def user_factors(self) -> DataFrame:
        return (
            self.table("user_factors")
            if self._saved_factors is None
            else self._saved_factors[0]
        )

    @cached_property
    def movie_factors(self) -> DataFrame:
        return (
            self.table("movie_factors")
            if self._saved_factors is None
            else self._saved_factors[1]
        )

    @property
    def factors(self) -> tuple[DataFrame, DataFrame]:
        """The user and movie factors of the stored models, always from the same saved version."""
        return self.user_factors, self.movie_factors

    @cached_property
    def saved_rank(self) -> int | None:
        """The rank of the model saved by a job, or ``None`` if the factors come from an external source."""
        return (
            None
            if self._saved_factors is None
            else self.movie_factors.agg(F.max("model_rank")).first()[0]
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The ``csv_lines`` table if it exists, otherwise the delivery files in the folders or folder globs."""
        if self._find("csv_lines"):
            return self.table("csv_lines")
        return files.read_deliveries(self.spark, self.locations)

    def delivered_file(self, name: str) -> DataFrame:
        """Like :attr:`deliveries`, but return only lines from files named ``name``; no other file is opened."""
        if self._find("csv_lines"):
            return self.table("csv_lines").filter(F.col("file_name") == name)
        return files.read_files_by_name(self.spark, self.locations, name)

    def lines(self, suffix: str) -> DataFrame:
        """Read the ``csv_lines`` table if it exists, otherwise the files in the folders that end in ``suffix``."""
        if self._find("csv_lines"):
            return self.table("csv_lines")
        return files.read_folders(self.spark, self.locations, suffix)

    def requested_users(self, user_ids: Iterable[int] | None = None) -> DataFrame:
        """Return the distinct users to score: ``user_ids`` if given, otherwise all users in ``score_requests``."""
        if user_ids is not None:
            return create_literal_df(
                self.spark, [(user_id,) for user_id in set(user_ids)], "user_id bigint"
            )
        return (
            self.table("score_requests")
            .select("user_id")
            .filter("user_id IS NOT NULL")
            .distinct()
        )

    @cached_property
    def _saved_factors(self) -> tuple[DataFrame, DataFrame] | None:
        storage_type, location = self._find("user_factors") or (None, None)
        if storage_type != "stored":
            return None
        user_table = Table(self.spark, location)
        movie_table = Table(
            self.spark, location.removesuffix("user_factors") + "movie_factors"
        )
        version = next(
            (commit.label for commit in reversed(user_table.commits) if commit.label),
            None,
        )
        return user_table.read(), movie_table.read(as_of=version)

    def _find(self, name: str) -> tuple[str, str] | None:
        """Look up a table's storage type (``source``, ``catalog``, ``stored`` or ``parquet``) and location."""
        if name in self.sources:
            return "source", name
        for location in self.locations:
            if location.startswith(CATALOG_PREFIX):
                qualified_name = f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
                if self.spark.catalog.tableExists(qualified_name):
                    return "catalog", qualified_name
            elif Table.has_been_written(self.spark, f"{location}/{name}"):
                return "stored", f"{location}/{name}"
            elif filesystem.exists(self.spark, f"{location}/{name}.parquet"):
                return "parquet", f"{location}/{name}.parquet"
        return None

    def _require(self, name: str) -> tuple[str, str]:
        resolved = self._find(name)
        if resolved is None:
            raise FileNotFoundError(f"No table {name} in {', '.join(self.locations)}.")
        return resolved


def save_factors(
    store: Store, user_factors: DataFrame, movie_factors: DataFrame
) -> None:
    """Overwrite the user and movie factor tables as a single version.

    Both commits share a version label and the user factors are written last, so if the job fails
    between the writes, :attr:`Dataset.factors` still returns the previous version of both.
    """
    version = uuid4().hex
    store.table("movie_factors", SCHEMAS["movie_factors"]).replace(
        movie_factors, version
    )
    store.table("user_factors", SCHEMAS["user_factors"]).replace(user_factors, version)
