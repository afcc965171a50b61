"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    get_sample_data_folder,
    collect_sorted_rows,
    run_duckdb_sql,
    table,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
_SYLLABLES = "ba ko mi tu re sa lo ne vi da pé gü zo ha fi ju".split()

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    a b bucket component_id count digest id ids kept label length line lines line_hash matches n_removed n_rows
    n_shingles n_tokens node offset piece place places rank row score sequence_id site size spans start text_hash
    tokens toxic word
""".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


# Nulls in every column; empty, blank, very long and non-ASCII texts; a duplicate row and a duplicate text.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\r\n", "a"),
    (-4, "Ünï cödé\u00a0 夜の歌 😀 x\x00y\u2003 end.\n\n  It's 12,5.", "b"),
    (5, generate_text(1, 30_000), "b"),
    (6, "x" * 50_000, "c"),
    (7, generate_text(2, 40), "c"),
    (7, generate_text(2, 40), "c"),
    (2**62, generate_text(2, 40), None),
    (None, generate_text(3, 20), "a"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text, source) rows, plus columns with conflicting names."""
    extra_columns = {
        name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return table(spark, DOCUMENTS_SCHEMA, rows).withColumns(extra_columns).coalesce(3)


def query_sample_rows(
    sql: str = "SELECT doc_id, text FROM documents", size: str = "sf0.001"
) -> list[tuple]:
    return collect_sorted_rows(run_duckdb_sql(get_sample_data_folder(size), sql))
