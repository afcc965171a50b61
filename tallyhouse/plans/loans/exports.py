"""The CSV exports of the lending offices: one folder each, with ``orders.csv``, ``plan.csv`` and ``payments.csv``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.money import has_sub_cent_digits, parse_money, to_cents, total
from tallyhouse.functions.numbers import COUNT_PATTERN
from tallyhouse.operators.joins import Lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources import delimited, folders
from tallyhouse.sources.archives import (
    from_path_name,
    record_long_names,
    restore_files,
    build_subfolder_path,
    to_path_name,
    resolve_long_names,
)
from tallyhouse.streaming.runner import drain, file_stream


def _build_export_schema(
    timestamp_columns: list[str], amount_column: str
) -> StructType:
    return StructType(
        [
            StructField(
                "order_id",
                LongType(),
                nullable=False,
                metadata={"pattern": COUNT_PATTERN},
            ),
            *[StructField(name, TimestampNTZType()) for name in timestamp_columns],
            StructField(amount_column, DecimalType(18, 2)),
        ]
    )


# Schema of each export type, keyed by file stem.
EXPORT_SCHEMAS = {
    "orders": _build_export_schema(["created_at", "put_at", "closed_at"], "issued_sum"),
    "plan": _build_export_schema(["plan_at"], "plan_sum_total"),
    "payments": _build_export_schema(["paid_at"], "paid_sum"),
}
TABLE_NAMES = (*EXPORT_SCHEMAS, "rejected")


def restore_exports(archive: DataFrame, folder: str) -> None:
    """Restore an archive of ``file_id``, ``folder``, ``file_name`` and ``file_text`` to per-office folders.

    Each folder holds the office's first file of each export type. All others go under ``~file-<file_id>/<office>/``.
    """
    office = to_path_name(F.col("folder"))
    file_name = to_path_name(F.col("file_name"))
    n_files = archive.count()
    with_paths = archive.withColumn("path", F.concat_ws("/", office, file_name))
    path_counts = with_paths.groupBy("path").agg(
        F.min("file_id").alias("first_id"), F.count("*").alias("files")
    )
    files = Lookup(path_counts.filter(F.col("files") > 1), "path").join(with_paths)
    is_extra_file = (F.col("file_id") != F.col("first_id")) | ~F.col("file_name").isin(
        [f"{kind}.csv" for kind in EXPORT_SCHEMAS]
    )
    per_file_folder = F.format_string(
        "%s/~file-%d", build_subfolder_path(F.col("file_id"), n_files), "file_id"
    )
    parent = F.when(is_extra_file, per_file_folder).otherwise(
        build_subfolder_path(F.col("folder"), n_files)
    )
    restore_files(files, F.concat_ws("/", parent, "path"), F.col("file_text"), folder)
    record_long_names(archive, "folder", folder)


def scan_exports(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read the lines of the three export types under ``folder``, ignoring other file names."""
    return delimited.scan_lines(
        reader, folder, "{" + ",".join(EXPORT_SCHEMAS) + "}.csv"
    )


def build_typed_tables(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Parse the lines that :func:`scan_exports` read from ``folder`` into the tables in ``TABLE_NAMES``.

    Each export type produces a table with the office's ``folder`` and its schema's columns. Invalid lines go to
    ``rejected`` with their source file and a rejection reason.
    """
    parsed = delimited.ParsedLines(lines, _parse_lines, ["stem"])
    tables = {
        name: parsed.accepted.filter(F.col("stem") == name).select(
            "folder", f"{name}.*"
        )
        for name in EXPORT_SCHEMAS
    }
    tables["rejected"] = _get_rejected_lines(parsed)
    return {
        name: resolve_long_names(df, "folder", folder) for name, df in tables.items()
    }


def load_exports(spark: SparkSession, folder: str, output: str) -> dict[str, DataFrame]:
    """Append new files under ``folder`` to the tables under ``output``; return all tables except ``rejected``.

    See :func:`build_typed_tables` for the tables. Each file is loaded exactly once, even across repeated or
    interrupted runs, so a corrected export must use a new path.
    """

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        tables = build_typed_tables(lines, folder)
        writes = [
            partial(folders.publish_batch, df, f"{output}/{name}", batch_id)
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)

    drain(scan_exports(file_stream(spark), folder), output, load_batch)
    office_field = StructField("folder", StringType())
    return {
        name: folders.read_batches(
            spark, f"{output}/{name}", StructType([office_field, *schema])
        )
        for name, schema in EXPORT_SCHEMAS.items()
    }


def count_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Count the ``lines`` rejected by :func:`load_exports` per office, table and reason."""
    schema = StructType.fromDDL("folder string, stem string, reason string")
    rejected = folders.read_batches(spark, f"{output}/rejected", schema)
    return rejected.groupBy("folder", F.col("stem").alias("table_name"), "reason").agg(
        F.count("*").alias("lines")
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines into one struct column per export type, populating only the matching one."""
    office, file_name = (
        F.split_part("path", F.lit("/"), F.lit(index)) for index in (-2, -1)
    )
    fields, stem = F.col("fields"), F.col("stem")
    records, schema_checks = {}, []
    for kind, schema in EXPORT_SCHEMAS.items():
        records[kind] = F.when(stem == kind, delimited.cast_record(fields, schema))
        schema_checks.append(
            F.when(stem == kind, delimited.matches_schema(fields, F.col(kind), schema))
        )
    return (
        lines.withColumns(
            {
                # `path` is a URI, so "+" is literal and must not be decoded as a space.
                "folder": from_path_name(
                    F.url_decode(F.replace(office, F.lit("+"), F.lit("%2B")))
                ),
                "stem": F.substring_index(file_name, ".", 1),
                "fields": delimited.split_unquoted_fields(F.col("line")),
            }
        )
        .withColumns(records)
        .withColumn("accepted", F.coalesce(*schema_checks))
        .drop("fields")
    )


def _get_rejected_lines(parsed: delimited.ParsedLines) -> DataFrame:
    rejected = parsed.rejected().withColumn(
        "fields", delimited.split_unquoted_fields(F.col("line"))
    )
    reasons = [
        F.when(
            F.col("stem") == kind,
            delimited.get_rejection_reason(F.col("fields"), EXPORT_SCHEMAS[kind]),
        )
        for kind in EXPORT_SCHEMAS
    ]
    return rejected.select(
        "folder",
        "stem",
        "path",
        "line_no",
        F.coalesce(*reasons).alias("reason"),
        "line",
    )


def convert_amounts_to_cents(archive: DataFrame) -> DataFrame:
    """Summarise each archived file's amounts in integer cents; ``noisy`` counts those with floating-point error."""
    records = delimited.split_records(
        archive.select("file_id", "file_text"), "file_text"
    )
    raw_amounts = records.select(
        "file_id", F.try_element_at("fields", F.lit(-1)).alias("written")
    )
    amount = F.col("amount")
    return (
        raw_amounts.withColumn("amount", parse_money(F.col("written")))
        .groupBy("file_id")
        .agg(
            F.count(amount).alias("amounts"),
            F.count_if(
                amount.isNotNull() & has_sub_cent_digits(F.col("written"))
            ).alias("noisy"),
            to_cents(total(amount)).alias("total_cents"),
            to_cents(F.min(amount)).alias("min_cents"),
            to_cents(F.max(amount)).alias("max_cents"),
        )
    )
