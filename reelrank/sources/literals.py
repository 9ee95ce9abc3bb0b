"""Create small DataFrames from driver-side values such as settings, report rows and profiles."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so the optimizer has size statistics and scans need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_profile_ratings(
    spark: SparkSession, profile: Iterable[Sequence[int]]
) -> DataFrame:
    """Create a ratings DataFrame from integer ``(user_id, movie_id, rating)`` triples."""
    rows = [(user_id, movie_id, float(rating)) for user_id, movie_id, rating in profile]
    return create_literal_df(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )
