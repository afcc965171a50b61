"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage consumes the full output of the previous one. Results are written as Parquet to shared storage and read
back, so losing an executor never recomputes a completed stage. All stages but the last preserve their input columns.

Null and empty texts pass the filters and are packed as a single end token. Near-deduplication also drops rows with a
null ``doc_id`` and keeps one row per ``doc_id``. Texts are never truncated, extra columns are passed through
regardless of name, and empty tables produce an empty result.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    boilerplate,
    decontamination,
    near_duplicates,
    packing,
    queries,
    toxicity,
)
from tallyhouse.session import build_session
from tallyhouse.sources.folders import publish_table
from tallyhouse.sources.reports import ReportFolder
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_scratch_folder, scratch_space


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and drop boilerplate-only documents, except full articles."""
    return boilerplate.remove_boilerplate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, width=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a 1,024-token sequence."""
    return packing.pack_sequences(packing.tokenize_and_split(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder.

    Each stage writes its table under ``output``, which defaults to a new folder on shared storage. Rerunning with the
    same ``output`` resumes the pipeline, skipping completed stages. A stage's intermediate tables are deleted as soon
    as its output is written.
    """
    results = ReportFolder(spark, output or new_scratch_folder(spark, "corpus"), sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = results.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and assemble the packed chunks into the ``sequences`` table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder for each stage's table and the sequences"
    )
    options = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    packed_df = run(spark, options.data, options.output)
    publish_table(packing.sequences(packed_df), f"{options.output}/sequences")


if __name__ == "__main__":
    main()
