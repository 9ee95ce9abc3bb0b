"""Read input tables from any Spark data source, with column mapping and type casting."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from reelrank.errors import TableDefinitionError
from reelrank.sources.literals import create_literal_df

# Tables that do not allow nulls in any column.
NON_NULL_TABLES = ("ratings", "movies")

# By default, these formats parse malformed records as nulls. Options set on the source take precedence.
STRICT_READ_OPTIONS = {"csv": {"mode": "FAILFAST"}, "json": {"mode": "FAILFAST"}}


def scan_table(
    spark: SparkSession, name: str | None, format: str | None = None, **options: str
) -> DataFrame:
    """Read a catalog table or, if ``format`` is given, load from that data source."""
    reader = spark.read.options(**options)
    return reader.table(name) if format is None else reader.format(format).load(name)


@dataclass(frozen=True)
class TableSource:
    """Data source configuration for the input table ``table``.

    ``location`` is a path if ``format`` is set, otherwise a catalog table name. ``fields`` maps
    target column names to source field names where they differ.
    """

    table: str
    location: str | None = None
    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    fields: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source and cast it to ``schema``. Missing fields raise immediately, invalid values at execution."""
        df = scan_table(
            spark,
            self.location,
            self.format,
            **{**STRICT_READ_OPTIONS.get(self.format, {}), **self.options},
        )
        if not df.columns and df.isEmpty():
            return create_literal_df(spark, [], schema)
        return df.select(
            *(
                self._typed(df, target_field)
                for target_field in StructType.fromDDL(schema)
            )
        )

    def _typed(self, df: DataFrame, target_field: StructField) -> Column:
        source_name = self.fields.get(target_field.name, target_field.name)
        target_type = target_field.dataType
        if source_name not in df.columns:
            raise TableDefinitionError(
                f"The source of {self.table} has no field {source_name}, only {df.columns}."
            )
        raw_value = F.col("`{}`".format(source_name.replace("`", "``")))
        if self.format == "csv" and isinstance(target_type, StringType):
            # The CSV reader parses empty fields as null.
            raw_value = F.coalesce(raw_value, F.lit(""))
        cast_value = raw_value.try_cast(target_type)
        is_valid = cast_value.isNotNull()
        if isinstance(target_type, DoubleType):
            is_valid &= F.abs(cast_value) < float("inf")
        if isinstance(target_type, IntegralType) and isinstance(
            df.schema[source_name].dataType, FractionalType
        ):
            is_valid &= (cast_value == raw_value) & raw_value.between(
                -(2**63), 2**63 - 1
            )
        if self.table not in NON_NULL_TABLES:
            is_valid |= raw_value.isNull()
        error_prefix = F.lit(
            f"A value of {source_name} does not fit {self.table}.{target_field.name}: "
        )
        error_expr = F.raise_error(
            F.concat(error_prefix, F.coalesce(raw_value.cast("string"), F.lit("null")))
        )
        return (
            F.when(is_valid, cast_value).otherwise(error_expr).alias(target_field.name)
        )
