"""Look up a micro-batch's users in a large table, using predicate pushdown to avoid a full scan."""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame

from reelrank import operators as ops
from reelrank.operators.joins import estimate_size_in_bytes
from reelrank.sources.tables import Store

# Maximum number of user ids to push down into a scan. A longer list would touch most pages anyway.
MAX_LISTED_USERS = 1000

# Parquet checks IN lists up to this size value by value against each page, and longer ones only by min/max range.
MAX_IN_LIST_SIZE = 10


def materialize_sorted_by_user(rows: DataFrame, store: Store, name: str) -> DataFrame:
    """Materialize ``rows``, sorted by user, as the table ``name``. Rebuild it only when the input files change."""
    files = sorted(rows.inputFiles())
    fingerprint = (
        sha256(repr((files, estimate_size_in_bytes(rows))).encode()).hexdigest()[:32]
        if files
        else uuid4().hex
    )
    table = store.table(name, rows.schema)
    if not (table.commits and table.commits[-1].label.startswith(fingerprint)):
        table.replace(
            rows.orderBy(*rows.columns), f"{fingerprint}-{len(table.commits)}"
        )
    return table.read()


class BatchUsers:
    """The distinct users in a micro-batch."""

    def __init__(self, users: DataFrame):
        self.users = users
        self._listed = sorted(
            users.limit(MAX_LISTED_USERS + 1).toArrow()["user_id"].to_pylist()
        )

    def pick(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these users. On a table sorted by user, a small batch reads only the matching pages."""
        if len(self._listed) > MAX_LISTED_USERS:
            return ops.filter_users(rows, self.users)
        return rows.filter(
            _build_id_predicate(self._listed) if self._listed else "false"
        )


def _build_id_predicate(ids: list[int]) -> str:
    if len(ids) <= MAX_IN_LIST_SIZE:
        return "user_id IN ({})".format(", ".join(f"{user_id:d}L" for user_id in ids))
    return f"({_build_id_predicate(ids[: len(ids) // 2])} OR {_build_id_predicate(ids[len(ids) // 2 :])})"
