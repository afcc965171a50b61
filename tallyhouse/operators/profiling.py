"""Exact and sketch-based column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tallyhouse.functions.columns import quoted_col, columns, zero_if_null
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sketches import distinct_estimate, distinct_sketch
from tallyhouse.sources.tables import create_single_row_df


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in ``df``."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    df: DataFrame, col_names: Sequence[str], as_type: str | None = None
) -> DataFrame:
    """Unpivot ``col_names`` into ``column_name`` and ``value``, casting them first if ``as_type`` is given."""
    if not col_names:
        return df.limit(0).select(
            F.lit("").alias("column_name"), F.lit(None).cast(as_type).alias("value")
        )
    if as_type:
        df = df.select(
            *[quoted_col(name).cast(as_type).alias(name) for name in col_names]
        )
    return df.unpivot([], columns(col_names), "column_name", "value")


def _common_numeric_type(df: DataFrame) -> str:
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType)
        for name in get_numeric_columns(df)
    )
    return "bigint" if all_integral else "double"


def _build_column_metadata(df: DataFrame) -> DataFrame:
    """Return one row per column, so that a profile lists every column even if the table is empty."""
    metadata = F.arrays_zip(
        F.lit(df.columns), F.lit([data_type for _, data_type in df.dtypes])
    )
    return (
        create_single_row_df(df.sparkSession)
        .select(F.inline(metadata))
        .toDF("column_name", "data_type")
    )


def profile_columns(df: DataFrame, qualitative: Sequence[str] = ()) -> DataFrame:
    """Return each column's type, kind, null count, and either its min, max, mean and stddev or its distinct count.

    Numeric columns are ``Quantitative`` unless listed in ``qualitative``. Other columns are ``Qualitative`` and
    get ``uniques``, an exact distinct count that treats null as a value.
    """
    numeric_cols = get_numeric_columns(df)
    categorical_cols = [name for name in df.columns if name not in numeric_cols]
    is_qualitative = F.col("column_name").isin([*categorical_cols, *qualitative])
    return (
        _build_column_metadata(df)
        .join(
            union_all(
                [
                    _profile_numeric_columns(df, numeric_cols),
                    _profile_categorical_columns(df, categorical_cols),
                ]
            ),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            "data_type",
            F.when(is_qualitative, "Qualitative")
            .otherwise("Quantitative")
            .alias("kind"),
            F.when(
                F.col("column_name").isin(categorical_cols), zero_if_null("uniques")
            ).alias("uniques"),
            "min_value",
            "max_value",
            "mean_value",
            "std_value",
            "missing",
        )
        .fillna(0, ["missing"])
    )


def _profile_numeric_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    return (
        unpivot_columns(df, col_names, _common_numeric_type(df))
        .groupBy("column_name")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.count_if(F.isnull("value")).alias("missing"),
        )
    )


def _profile_categorical_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    return (
        unpivot_columns(df, col_names, "string")
        .groupBy("column_name", "value")
        .agg(F.count_if(F.isnull("value")).alias("missing"))
        .groupBy("column_name")
        .agg(F.count("*").alias("uniques"), F.sum("missing").alias("missing"))
    )


def profile_columns_approx(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return each column's exact non-null count (``filled``), ``distinct_estimate`` and, if numeric, ``median_estimate``.

    Only fixed-size sketches are shuffled. The median is one of the column's values, with a relative rank
    error of at most ``1 / accuracy``.
    """
    hashed = df.select(
        *[
            F.when(quoted_col(name).isNotNull(), F.xxhash64(quoted_col(name))).alias(
                name
            )
            for name in df.columns
        ]
    )
    distinct_counts = (
        unpivot_columns(hashed, df.columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("filled"),
            distinct_estimate(distinct_sketch(F.col("value"))).alias(
                "distinct_estimate"
            ),
        )
    )
    medians = (
        unpivot_columns(df, get_numeric_columns(df), _common_numeric_type(df))
        .groupBy("column_name")
        .agg(F.approx_percentile("value", 0.5, accuracy).alias("median_estimate"))
    )
    return (
        _build_column_metadata(df)
        .drop("data_type")
        .join(distinct_counts, "column_name", "left")
        .join(medians, "column_name", "left")
        .fillna(0, ["filled", "distinct_estimate"])
    )
