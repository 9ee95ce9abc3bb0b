"""Parquet-backed tables with atomic commits and idempotent writes.

Each write goes to a new folder under ``data/`` and becomes visible only once a commit marker of the
same name exists under ``commits/``. Files are never overwritten or deleted, so readers never see
partial writes. A write's optional label is its idempotency key: if the label is already committed,
the write is skipped, making reruns and micro-batch replays safe. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.errors import TableDefinitionError
from reelrank.sources import filesystem
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import new_scratch_folder

DEFINITION_FILE = "table.json"

# Commit label for a table's initial load, so that later runs skip it.
FIRST_RUN = "first-run"

# Upserts write only the changed rows. After this many, the table is compacted into a full snapshot.
UPSERTS_PER_COMPACTION = 32


class Commit(NamedTuple):
    """A committed write. ``attempt`` keeps a retry from colliding with files left by a failed write."""

    number: int
    kind: str
    label: str
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        number, kind, label, attempt = name.split(".")
        return cls(int(number), kind, label, attempt)

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.label}.{self.attempt}"


class Table:
    """A snapshot of an existing table at the time it was opened, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        definition = json.loads(
            filesystem.read_text_file(spark, f"{path}/{DEFINITION_FILE}")
        )
        markers = filesystem.glob(
            spark, f"{filesystem.escape_glob(path)}/commits/[0-9]*"
        )
        self.spark = spark
        self.path = path
        self.columns: dict[str, str] = definition["columns"]
        self.key: list[str] = definition["key"]
        self.commits = [Commit.parse(marker.name) for marker in markers]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at ``path``."""
        return filesystem.exists(spark, f"{path}/{DEFINITION_FILE}")

    @classmethod
    def has_been_written(cls, spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at ``path`` and has at least one commit."""
        return cls.exists(spark, path) and bool(cls(spark, path).commits)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
    ) -> "Table":
        """Open the table at ``path``, creating an empty one if it does not exist."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        expected = {
            "columns": {f.name: f.dataType.simpleString() for f in fields},
            "key": list(key),
        }
        if not cls.exists(spark, path):
            filesystem.write_note(
                spark, f"{path}/{DEFINITION_FILE}", json.dumps(expected, indent=2)
            )
        table = cls(spark, path)
        actual = {"columns": table.columns, "key": table.key}
        if actual != expected:
            raise TableDefinitionError(
                f"{path} is defined as {actual}, but {expected} is needed."
            )
        return table

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return _to_ddl(self.columns)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot as of the commit labelled ``as_of``."""
        active_commits = self._live(as_of)
        if any(commit.kind == "amend" for commit in active_commits):
            return self._amended(active_commits)
        upserts = [commit for commit in active_commits if commit.kind == "upsert"]
        base_rows = self._scan(
            [commit for commit in active_commits if commit.kind != "upsert"],
            self.columns,
        )
        if not upserts:
            return base_rows
        changes = self._scan(
            upserts, {**self.columns, "_commit": "int", "_deleted": "boolean"}
        )
        if len(upserts) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_commit"))
            )
            changes = changes.withColumn("_age", recency_rank).filter("_age = 1")
        unchanged_rows = base_rows.join(
            changes.select(*self.key), self.key, "left_anti"
        )
        return (
            changes.filter(~F.col("_deleted"))
            .select(*self.columns)
            .unionByName(unchanged_rows)
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows to a table that has no key."""
        if self.key:
            raise TableDefinitionError(f"{self.path} has a key; use upsert or replace.")
        self._write("append", rows, label)

    def amend(
        self, rows: DataFrame, column: str, values: Sequence, label: str | None = None
    ) -> None:
        """Replace the rows whose ``column`` is in ``values`` with ``rows``, without rewriting any others."""
        if self.key:
            raise TableDefinitionError(f"{self.path} has a key; use upsert or replace.")
        self._write("amend", rows, label, note=json.dumps([column, list(values)]))

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Insert or update rows by key. Keys must be non-null and unique within ``rows``.

        Rows matching ``delete_where`` delete their key from the table instead.
        """
        if not self.key:
            raise TableDefinitionError(
                f"{self.path} has no key; use append or replace."
            )
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if not self.commits:
            # Write the initial load as the base snapshot, so readers never have to sort it when merging upserts.
            self.replace(rows.filter(~is_deleted), label)
            return
        self._write(
            "upsert",
            rows,
            label,
            F.lit(self._next_number).alias("_commit"),
            is_deleted.alias("_deleted"),
        )
        if (
            sum(commit.kind == "upsert" for commit in self._live())
            >= UPSERTS_PER_COMPACTION
        ):
            self.compact()

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Atomically replace the table's contents with ``rows``."""
        self._write("replace", rows, label)

    def compact(self) -> None:
        """Rewrite the current snapshot into a single folder, so that reads are a plain scan."""
        self.replace(
            self.read().sortWithinPartitions(*self.key) if self.key else self.read()
        )

    def single_folder(self) -> str:
        """Return a folder containing exactly the current snapshot, compacting the table if necessary."""
        if [commit.kind for commit in self._live()] not in (["replace"], ["append"]):
            self.compact()
        return self._folder(self.commits[-1])

    def superseded(self) -> list[str]:
        """List the data folders that the current snapshot no longer references, for a retention job to expire."""
        return [self._folder(commit) for commit in self.commits[: -len(self._live())]]

    @property
    def _next_number(self) -> int:
        return self.commits[-1].number + 1 if self.commits else 1

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/data/{commit.name}"

    def _live(self, as_of: str | None = None) -> list[Commit]:
        commits = self.commits
        if as_of is not None:
            commits = commits[: [commit.label for commit in commits].index(as_of) + 1]
        replace_indices = [
            index for index, commit in enumerate(commits) if commit.kind == "replace"
        ]
        return commits[max(replace_indices, default=0) :]

    def _amended(self, active_commits: list[Commit]) -> DataFrame:
        """Scan each group of commits between amendments, filtering out rows replaced by later amendments."""
        scans = []
        is_current = F.lit(True)
        commit_group = []
        for commit in reversed(active_commits):
            commit_group.append(commit)
            if commit.kind == "amend":
                scans.append(self._scan(commit_group, self.columns).filter(is_current))
                column, values = json.loads(
                    filesystem.read_text_file(
                        self.spark, f"{self.path}/commits/{commit.name}"
                    )
                )
                is_current = is_current & (
                    F.col(column).isNull() | ~F.col(column).isin(values)
                )
                commit_group = []
        return reduce(
            DataFrame.union,
            scans,
            self._scan(commit_group, self.columns).filter(is_current),
        )

    def _scan(self, commits: list[Commit], columns: dict[str, str]) -> DataFrame:
        schema = _to_ddl(columns)
        if not commits:
            return create_literal_df(self.spark, [], schema)
        folders = [filesystem.escape_glob(self._folder(commit)) for commit in commits]
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(
        self,
        kind: str,
        rows: DataFrame,
        label: str | None,
        *metadata_cols: Column,
        note: str = "",
    ) -> None:
        if label is not None:
            if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
                raise ValueError(
                    f"A label holds only letters, digits, '_' and '-', not {label!r}."
                )
            if self.has(label):
                return
        commit = Commit(self._next_number, kind, label or "", uuid4().hex)
        typed_cols = [
            F.col(name).cast(column_type) for name, column_type in self.columns.items()
        ]
        rows.select(*typed_cols, *metadata_cols).write.parquet(self._folder(commit))
        filesystem.write_note(self.spark, f"{self.path}/commits/{commit.name}", note)
        self.commits.append(commit)


class Store:
    """The root folder for a job's tables. Defaults to a new folder in the shared scratch location."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_folder(spark)

    def table(
        self, name: str, schema: str | StructType, key: Sequence[str] = ()
    ) -> Table:
        """Open a table by name, creating it if it does not exist."""
        return Table.create(self.spark, f"{self.folder}/{name}", schema, key)

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of an existing table."""
        return Table(self.spark, f"{self.folder}/{name}").read()

    def publish(
        self, name: str, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Replace a table with ``rows`` and read it back. The previous snapshot stays readable until the commit."""
        table = self.table(name, rows.schema)
        table.replace(rows, label)
        return table.read()

    def put_rows(
        self, name: str, rows: DataFrame, key: Sequence[str] = ("row_key",)
    ) -> DataFrame:
        """Upsert ``rows`` by key, creating the table if needed, and return its updated contents."""
        table = self.table(name, rows.schema, key)
        table.upsert(rows)
        return table.read()


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {column_type}" for name, column_type in columns.items())
