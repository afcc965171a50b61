"""Helpers for reading named Parquet tables from a data folder and creating small literal DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` with its stored schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Embed a few ``rows`` as literals in the query plan. Unlike ``createDataFrame``, this starts no Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = F.array(
        *[F.struct(*map(F.lit, row)).cast(struct_type) for row in rows]
    ).cast(ArrayType(struct_type))
    return create_single_row_df(spark).select(F.inline(records))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any join or union."""
    return create_literal_df(spark, [], schema).limit(0)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, as a base for exploding literals."""
    return spark.range(0, 1, numPartitions=1).select()
