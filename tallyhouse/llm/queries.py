"""Queries that run the corpus operators on the full tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    boilerplate,
    decontamination,
    likelihood,
    packing,
    personal_data,
    token_files,
    toxicity,
)
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_scratch_folder


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items and their positions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position, with a checksum replacing its ids."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), capacity=1024
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a 0.85 similarity threshold, and whether the document is kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files under ``output``, read them back, and return each document's position and checksum."""
    folder = output or new_scratch_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return (
        token_files.read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    return boilerplate.strip_boilerplate(read_table(spark, data_dir, "documents"))


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, holding out a fifth for evaluation."""
    return toxicity.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~_is_in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), its predicted label, and whether its true label was held out."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int")
    scored = toxicity.score(docs, toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with a seventh of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = likelihood.score(docs, likelihood.fit(docs.filter(~_is_in_fold(2, 7))))
    return scored.select(
        "doc_id", _is_in_fold(2, 7).alias("held_out"), *scored.columns[1:]
    )


def personal_data_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unobfuscated PII counts by kind, a digest of those spans, and a list of all its spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(unobfuscated, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    unobfuscated = F.filter("spans", lambda span: ~span["disguised"])
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_spans, personal_data.PII_KINDS),
        F.sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
