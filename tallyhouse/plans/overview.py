"""Table profiles and archived CSV file previews for a data folder."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.quality import summarize_tables
from tallyhouse.sources import delimited
from tallyhouse.sources.tables import read_table

MAIN_TABLES = (
    "loan_orders",
    "loan_plan",
    "loan_payments",
    "ledger_rows",
    "track_catalog",
)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shape, column types and null counts of the five main source tables."""
    return summarize_tables(
        {name: read_table(spark, data_dir, name) for name in MAIN_TABLES}
    )


def csv_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each archived loan and track file as raw strings, one row per cell."""

    def preview_files(
        table_name: str, split_fields: Callable[[Column], Column]
    ) -> DataFrame:
        files_df = read_table(spark, data_dir, table_name)
        tagged_df = files_df.select(
            F.lit(table_name).alias("table_name"), "file_id", "file_name", "file_text"
        )
        return delimited.extract_first_records(tagged_df, "file_text", split_fields)

    return preview_files("loan_files", delimited.split_unquoted_fields).union(
        preview_files("track_files", delimited.split_quoted_fields)
    )


TABLE_OVERVIEW_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, column_index::INT AS column_no,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {name}) AS table_rows, count(*) OVER ()::INT AS table_columns,
           filled, (SELECT count(*) FROM {name}) - filled AS missing
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    JOIN (SELECT * FROM duckdb_columns() WHERE table_name = '{name}') USING (column_name)
    """ for name in MAIN_TABLES)

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'

FILE_PREVIEW_SQL = rf"""
WITH files AS (
    SELECT table_name, file_id, file_name,
           string_split_regex(regexp_replace(file_text, '^' || chr(65279), ''), '\r?\n') AS lines
    FROM (SELECT 'loan_files' AS table_name, * FROM loan_files
          UNION ALL BY NAME SELECT 'track_files' AS table_name, * FROM track_files)
), file_lines AS (
    SELECT * EXCLUDE lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), file_fields AS (
    SELECT *, CASE WHEN table_name = 'loan_files' THEN string_split(line, ',')
                   WHEN len(string_split(line, '"')) % 2 = 1 AND regexp_full_match(line || ',', '({_FIELD},)+')
                   THEN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                         FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)] END AS fields
    FROM file_lines WHERE line <> ''
), records AS (
    SELECT r.*, h.fields AS names,
           row_number() OVER (PARTITION BY table_name, file_id ORDER BY r.line_no)::INT AS record_no
    FROM file_fields r JOIN file_fields h USING (table_name, file_id)
    WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) = len(h.fields)
)
SELECT table_name, file_id, file_name, record_no, generate_subscripts(fields, 1)::INT AS column_no,
       unnest(names) AS column_name, nullif(unnest(fields), '') AS cell_text
FROM records WHERE record_no <= 5
"""
