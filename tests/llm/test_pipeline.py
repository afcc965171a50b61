"""Tests that each pipeline stage removes only its target documents. All text, including insults, is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse import workspace
from tallyhouse.session import SESSION_DEFAULTS
from tallyhouse.sources.tables import read_table
from tests.llm.brute_force import pack_token_ids, encode_text
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    override_conf,
    interrupt_before_publish,
)


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(docs, labels, benchmark):
        make_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
        pq.write_table(
            build_arrow_table("doc_id long, toxic int", labels),
            tmp_path / "labels.parquet",
        )
        pq.write_table(
            build_arrow_table("item_id long, text string", benchmark),
            tmp_path / "benchmark.parquet",
        )
        return str(tmp_path)

    return write_inputs


@pytest.fixture
def own_shared_folder(spark, tmp_path_factory, monkeypatch):
    """Redirect scratch tables to an isolated folder that no other session writes to."""
    workspace.shared_folder(spark)
    folder = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(folder))
    return folder


def test_stages_drop_expected_documents_and_pack_the_rest(
    spark, folder_with, tmp_path_factory
):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 200)}
    docs_with_footer = [
        (doc_id, f"{text}\nAll rights reserved.", f"site {doc_id % 20}")
        for doc_id, text in clean_texts.items()
    ]
    toxic_docs = [
        (
            n,
            f"{generate_text(n, 20)} grobble {generate_text(-n - 1, 20)} plonkus {generate_text(n + 50, 9)}",
        )
        for n in range(300, 320)
    ]
    docs_to_drop = [
        (400, "All rights reserved."),
        (401, generate_text(100, 81)),
        (402, f"{generate_text(402, 60)} {generate_text(999, 25)}"),
    ]
    labels = [(doc_id, 0) for doc_id in clean_texts] + [
        (doc_id, 1) for doc_id, _ in toxic_docs[:15]
    ]
    input_dir = folder_with(
        [*EDGE_CASE_ROWS, *docs_with_footer, *toxic_docs, *docs_to_drop],
        labels,
        [(1, generate_text(999, 25))],
    )

    output_dir = str(tmp_path_factory.mktemp("out"))
    with interrupt_before_publish("decontamination"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    with override_conf(spark, SESSION_DEFAULTS):
        corpus_pipeline.main([input_dir, output_dir])
    *filtered_dfs, packed_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    input_dfs = [read_table(spark, input_dir, "documents"), *filtered_dfs]

    assert all(df.dtypes == input_dfs[0].dtypes for df in filtered_dfs)
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in input_dfs
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(300, 320)), {400}, {401, 2**62, None}, {402}]

    expected_texts = clean_texts | {row[0]: row[1] for row in EDGE_CASE_ROWS[:7]}
    tokens_by_doc = {}
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        tokens_by_doc[piece.doc_id] = tokens_by_doc.get(piece.doc_id, b"") + piece.ids
    assert tokens_by_doc == {
        doc_id: pack_token_ids(encode_text(text))
        for doc_id, text in expected_texts.items()
    }
    sequences = spark.read.parquet(f"{output_dir}/sequences").collect()
    assert sum(len(row.ids) for row in sequences) == sum(
        map(len, tokens_by_doc.values())
    )


def test_deduplicates_syndicated_article_and_cleans_up_scratch_tables(
    spark, folder_with, own_shared_folder, tmp_path_factory
):
    duplicates = [
        (doc_id, f"{generate_text(1, 40)}\n{generate_text(2, 40)}", f"site {doc_id}")
        for doc_id in range(5, 25)
    ]
    packed_df = corpus_pipeline.run(
        spark, folder_with(duplicates, [], []), str(tmp_path_factory.mktemp("out"))
    )
    assert_rows_equal(
        packed_df.select("doc_id", "ids"),
        [(5, pack_token_ids(encode_text(duplicates[0][1])))],
    )
    assert list(own_shared_folder.iterdir()) == []


def test_empty_input_produces_no_sequences(spark, folder_with):
    assert_rows_equal(corpus_pipeline.run(spark, folder_with([], [], [])), [])
