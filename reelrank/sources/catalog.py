"""Register stored tables in the Spark catalog so they can be queried without this library."""

from reelrank.errors import TableDefinitionError
from reelrank.sources import filesystem
from reelrank.sources.tables import Table

# Table comment that distinguishes a table published by this library from an unrelated one with the same name.
PUBLISHED_TABLE_COMMENT = "Published by reelrank"


def publish_table(table: Table, name: str) -> None:
    """Point the Parquet catalog table ``name`` at the current data of ``table``, creating it if needed.

    The table location switches atomically between fully written folders. A session that has already
    read the table sees stale data until it runs ``REFRESH TABLE``.
    """
    spark = table.spark
    fs, path = filesystem.resolve_path(spark, table.single_folder())
    location = (
        fs.makeQualified(path).toString().replace("\\", "\\\\").replace("'", "\\'")
    )
    if not spark.catalog.tableExists(name):
        statement = f"CREATE TABLE IDENTIFIER(:name) ({table.schema}) USING parquet COMMENT '{PUBLISHED_TABLE_COMMENT}' LOCATION"
    elif spark.catalog.getTable(name).description == PUBLISHED_TABLE_COMMENT:
        statement = "ALTER TABLE IDENTIFIER(:name) SET LOCATION"
    else:
        raise TableDefinitionError(
            f"{name} exists already, and was not published by this library."
        )
    spark.sql(f"{statement} '{location}'", {"name": name})
