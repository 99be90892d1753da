"""Tests that each pipeline stage removes only the invalid rows injected for that stage."""

import pytest

import corpus_pipeline
from seedline.sources.lineage import folders_read
from seedline.sources.scratch import save_step
from tests.building import make_df
from tests.comparing import list_scratch_folders
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def write_tables(spark, folder, rows: list[tuple]) -> str:
    docs = documents(spark, rows, ", lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, generate_text(500, 20))]
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_row(spark, tmp_path):
    invalid_rows = [
        (101, "совсем другой язык"),
        (102, generate_text(1, 200).replace(" ", "\n")),
        (103, generate_text(2, 200) + " post"),
        (104, f"{generate_text(104, 100)} {generate_text(500, 12)}"),
    ]
    rows = [(n, generate_text(n, 200), "xx", f"source{n % 3}") for n in range(30)]
    folder = write_tables(
        spark, tmp_path, rows + [(*row, None, None) for row in invalid_rows]
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs.dtypes
    remaining_ids = {row[0] for row in rows + invalid_rows}
    original_conf = spark.conf.getAll
    for (_, stage), (doc_id, _) in zip(corpus_pipeline.STAGES, invalid_rows):
        docs = save_step(stage(spark, docs, folder))
        remaining_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row.doc_id for row in pieces.collect()} == remaining_ids
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "rows, lang, packed",
    [
        ([], "xx", []),
        (EDGE_CASE_ROWS, "xx", [None, -1, 904, 905, 906, 907, 907]),
        (EDGE_CASE_ROWS, None, [None, -1, 902, 904, 905, 906, 907, 907]),
    ],
)
def test_edge_case_empty_and_unlabelled_tables(spark, tmp_path, rows, lang, packed):
    # A language's only example is never held out, so the model trains on both outlier texts.
    label_overrides = {-1: lang and "ja", 905: lang and "zz"}
    folder = write_tables(
        spark,
        tmp_path,
        [(*row, label_overrides.get(row[0], lang), None) for row in rows],
    )
    existing_folders = list_scratch_folders(spark)
    first_pieces = (
        corpus_pipeline.run(spark, folder).filter("start = 0").orderBy("doc_id")
    )
    assert list_scratch_folders(spark) - existing_folders == folders_read(first_pieces)
    assert [row.doc_id for row in first_pieces.collect()] == packed
