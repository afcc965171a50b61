"""CSV readers: schema inference for exploration, and a strict load that gives a reason for every rejected line.

Spark's CSV reader is permissive with short lines and malformed numbers, and doesn't report why a line failed. The
strict load therefore reads plain text lines, which keeps large files splittable, and validates the fields itself.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.functions.dates import TIMESTAMP_PATTERN
from tallyhouse.functions.money import AMOUNT_PATTERN, MONEY_TYPE
from tallyhouse.functions.numbers import (
    INTEGER_PATTERN,
    is_decimal,
    is_integer,
    matches,
)
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.sources import folders
from tallyhouse.workspace import materialize, materialize_to_parquet

# An RFC 4180 field: quoted with inner quotes doubled, or unquoted up to the next comma.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
# Validation regex for each data type.
_TYPE_PATTERNS = {
    "string": "[^\n]++",
    "bigint": INTEGER_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
    MONEY_TYPE: AMOUNT_PATTERN,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a CSV with a header and standard quoting. Without a ``schema``, types are inferred in an extra pass."""
    return spark.read.csv(
        str(path),
        schema,
        header=True,
        inferSchema=schema is None,
        escape='"',
        encoding=encoding,
    )


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each ``.csv`` in ``folder`` into its own DataFrame with an inferred schema, keyed by file stem."""
    files = [PurePosixPath(name) for name in folders.list_folder(spark, folder)]
    return {
        file.stem: read_csv(spark, f"{folder}/{file}")
        for file in files
        if file.suffix == ".csv"
    }


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read each ``line`` of the UTF-8 files under ``folder`` matching the glob ``pattern``, for :class:`ParsedLines`."""
    text_df = reader.text(
        str(folder), lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.col("value").alias("line"),
    )


class ParsedLines:
    """The output of :func:`scan_lines` parsed with ``parse``, excluding headers and empty lines.

    ``parse`` adds typed columns and an ``accepted`` flag; only rejected lines retain their raw text. The result is
    materialized, partitioned by that flag and the ``partition_by`` columns, so the files are parsed once and each
    downstream table reads only its own partitions.
    """

    def __init__(
        self,
        lines: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        line = F.col("line")
        without_last_byte = F.substring(
            line.cast("binary"), 1, F.octet_length(line) - 1
        ).cast("string")
        indexed_df = lines.withColumns(
            {
                "_order": F.monotonically_increasing_id(),
                "line": F.when(line.endswith("\r"), without_last_byte).otherwise(line),
            }
        )
        validated_df = parse(indexed_df).withColumn(
            "accepted", F.col("accepted") & F.is_valid_utf8(line) & (line != "")
        )
        rejected_text = F.when(~F.col("accepted"), F.make_valid_utf8(line))
        self._lines = materialize_to_parquet(
            validated_df.withColumn("line", rejected_text),
            "lines",
            ["accepted", *partition_by],
        )
        # Each input split is read sequentially by a single task, so its lines have consecutive IDs.
        splits = self._lines.groupBy("path", "_split_start").agg(
            F.min("_order").alias("first_id"),
            F.min_by("accepted", "_order").alias("first_accepted"),
            F.count("*").alias("lines"),
        )
        self._splits = materialize(splits)

    @cached_property
    def accepted(self) -> DataFrame:
        """The accepted lines, selected without shuffling them.

        Headers normally fail to parse and are already excluded. Only headers that do parse need an anti join.
        """
        lines = self._lines.filter("accepted").drop("line", "accepted")
        headers = self._splits.filter(
            (F.col("_split_start") == 0) & F.col("first_accepted")
        ).select("first_id")
        return (
            lines
            if headers.isEmpty()
            else Lookup(headers, "first_id").join(lines, "left_anti", on="_order")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their ``line_no`` in the source file."""
        lines = self._lines.filter(~F.col("accepted") & (F.col("line") != ""))
        return self._numbered(lines, "line_no", per_file=True).filter(
            F.col("line_no") > 1
        )

    def accepted_in_order(self, output_col: str) -> DataFrame:
        """Return the accepted lines with ``output_col``, their position among all lines of all files in path order."""
        return self._numbered(self.accepted, output_col, per_file=False)

    def _numbered(self, lines: DataFrame, output_col: str, per_file: bool) -> DataFrame:
        """Add line numbers to ``lines`` using one offset per input split."""
        order_cols, split_key = ["path", "_split_start"], F.unhex(
            F.md5(F.concat_ws("#", "path", "_split_start"))
        )
        partition_cols = ["path"] if per_file else []
        running_counts = with_running_totals(
            self._splits,
            order_cols,
            {"through": F.col("lines")},
            partition_cols,
            split=not per_file,
        )
        offset = F.col("through") - F.col("lines") + 1 - F.col("first_id")
        offsets = Lookup(
            running_counts.select(split_key.alias("_split"), offset.alias("_shift")),
            "_split",
        )
        joined_df = offsets.join(lines.withColumn("_split", split_key), "inner")
        return joined_df.withColumn(output_col, F.col("_order") + F.col("_shift")).drop(
            "_split", "_shift"
        )


def split_unquoted_fields(line: Column) -> Column:
    """Split a line into fields, treating every comma as a delimiter."""
    return F.split(line, ",")


def split_quoted_fields(line: Column) -> Column:
    """Split a line with standard CSV quoting into unquoted fields. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    is_well_formed = (quote_count % 2 == 0) & matches(
        terminated, f"(?:(?:{_FIELD_PATTERN}),)++"
    )
    fields = F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), split_unquoted_fields(line)).when(
        is_well_formed, F.transform(fields, unquote)
    )


def cast_record(fields: Column, schema: StructType) -> Column:
    """Cast ``fields`` by position to a ``schema`` struct, with empty fields as null. See :func:`matches_schema`."""
    raw_values = [F.get(fields, index) for index in range(len(schema))]
    return F.struct(
        *[
            _cast_field(text, field).alias(field.name)
            for text, field in zip(raw_values, schema)
        ]
    )


def _cast_field(text: Column, field: StructField) -> Column:
    return (
        F.when(text != "", text)
        if isinstance(field.dataType, StringType)
        else text.try_cast(field.dataType)
    )


def _get_field_pattern(field: StructField) -> str:
    """Return a field's validation regex: the ``pattern`` in its metadata, or the default for its type."""
    pattern = (
        field.metadata.get("pattern") or _TYPE_PATTERNS[field.dataType.simpleString()]
    )
    return f"(?:{pattern})?" if field.nullable else f"(?:{pattern})"


def matches_schema(fields: Column, record: Column, schema: StructType) -> Column:
    """Check that ``fields`` match ``schema`` in count and format, given the ``record`` cast from them.

    A single regex validates the whole line. Per-field checks would make the generated code too large for the JVM to
    compile, so they are left to :func:`get_rejection_reason`, which only runs on rejected lines.
    """
    is_valid = matches(
        F.array_join(fields, "\n"), "\n".join(map(_get_field_pattern, schema))
    )
    for index, field in enumerate(schema):
        if isinstance(field.dataType, TimestampNTZType):
            is_valid &= record[field.name].isNotNull() | (F.get(fields, index) == "")
    return fields.isNotNull() & is_valid


def get_rejection_reason(fields: Column, schema: StructType) -> Column:
    """Return the first ``schema`` violation in a rejected line's ``fields``, or an encoding error if there is none."""
    reason = F.when(fields.isNull(), "broken quoting").when(
        F.size(fields) != len(schema),
        F.format_string(f"%d fields instead of {len(schema)}", F.size(fields)),
    )
    for index, field in enumerate(schema):
        text = F.get(fields, index)
        if not field.nullable:
            reason = reason.when(text == "", f"no {field.name}")
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                ~matches(text, _get_field_pattern(field)), f"unreadable {field.name}"
            )
        if isinstance(field.dataType, TimestampNTZType):
            reason = reason.when(
                (text != "") & _cast_field(text, field).isNull(),
                f"unreadable {field.name}",
            )
    return reason.otherwise("not UTF-8")


def _extract_first_line(text_col: str) -> Column:
    """Extract the first line of a file's contents without the byte-order mark, or null if the line is empty."""
    return F.nullif(
        F.regexp_extract(text_col, "\\A\ufeff?([^\n]*?)(?:\r?\n|\\z)", 1), F.lit("")
    )


def extract_first_records(
    files: DataFrame,
    text_col: str,
    split_fields: Callable[[Column], Column],
    max_records: int = 5,
) -> DataFrame:
    """Return the untyped cells of the first ``max_records`` records of each CSV file in ``text_col``, without a shuffle.

    A record is a non-empty line after the header for which ``split_fields`` gives the header's field count. Each row has
    the file's other columns, ``record_no``, ``column_no``, ``column_name`` and ``cell_text`` (null if empty).
    """

    def append_record(acc: Column, line: Column) -> Column:
        is_record = (line != "") & (
            F.array_size(split_fields(line)) == F.array_size("header")
        )
        return F.when(
            (F.size(acc) < max_records) & is_record, F.array_append(acc, line)
        ).otherwise(acc)

    passthrough_cols = files.drop(text_col).columns
    data_lines = F.split(F.get(F.split(text_col, "\n", 2), 1), "\r?\n")
    with_header_df = files.withColumn(
        "header", _extract_first_line(text_col)
    ).withColumn("header", split_fields(F.col("header")))
    first_records = F.aggregate(
        data_lines, F.array().cast("array<string>"), append_record
    )
    lines = with_header_df.select(
        *passthrough_cols, "header", F.posexplode(first_records).alias("record", "line")
    )
    cells = lines.select(
        "*", F.posexplode(split_fields(F.col("line"))).alias("index", "cell")
    )
    return cells.select(
        *passthrough_cols,
        (F.col("record") + 1).alias("record_no"),
        (F.col("index") + 1).alias("column_no"),
        F.get("header", "index").alias("column_name"),
        F.nullif(F.col("cell"), F.lit("")).alias("cell_text"),
    )


def split_records(files: DataFrame, text_col: str) -> DataFrame:
    """Split the unquoted CSV file contents in ``text_col`` into records with ``header`` and ``fields`` columns.

    A record is a non-empty line after the header with the same field count. Other lines are retained with null
    ``fields`` so that no file is dropped. ``header`` is null if the file's first line is empty.
    """
    with_header_df = files.withColumn(
        "header", split_unquoted_fields(_extract_first_line(text_col))
    )
    passthrough_cols = [name for name in with_header_df.columns if name != text_col]
    lines = with_header_df.select(
        *passthrough_cols,
        F.posexplode(F.split(text_col, "\r?\n")).alias("_index", "_line"),
    )
    field_count_matches = F.size("fields") == F.coalesce(
        F.array_size("header"), F.lit(1)
    )
    is_record = (F.col("_index") > 0) & (F.col("_line") != "") & field_count_matches
    return (
        lines.withColumn("fields", split_unquoted_fields(F.col("_line")))
        .withColumn("fields", F.when(is_record, F.col("fields")))
        .drop("_index", "_line")
    )


def infer_column_types(files: DataFrame, file_id_col: str, text_col: str) -> DataFrame:
    """Infer the narrowest type of each column in each unquoted CSV file, returning one row per file and column.

    ``inferred_type`` is ``empty``, ``bigint``, ``double`` or ``string``. ``records`` is the file's record count
    and ``filled`` is the number of non-empty values in the column.
    """
    field = F.get("fields", "index")
    types_by_rank = F.lit(["empty", "bigint", "double", "string"])
    type_rank = F.when(
        field != "",
        F.when(is_integer(field), 1).when(is_decimal(field), 2).otherwise(3),
    )
    return (
        split_records(files.select(file_id_col, text_col), text_col)
        .select(
            file_id_col, "fields", F.posexplode("header").alias("index", "column_name")
        )
        .groupBy(file_id_col, (F.col("index") + 1).alias("column_no"), "column_name")
        .agg(
            types_by_rank[zero_if_null(F.max(type_rank))].alias("inferred_type"),
            F.count("fields").alias("records"),
            F.count_if(field != "").alias("filled"),
        )
    )
