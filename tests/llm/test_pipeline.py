"""Each pipeline stage handles its own type of defect and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from cupel.llm.queries import read_table
from cupel.scratch import store
from tests.llm.support import generate_text, write_corpus
from tests.support import assert_rows, create_df

# Synthetic test data.
PASSAGE = generate_text(900, 70)
ITEM = generate_text(901, 30)
CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id, 200) for doc_id in range(100)} | {
    100: f"{generate_text(100, 200)} {PASSAGE}"
}
BAD_DOCUMENTS = {
    101: "too short",
    102: generate_text(102, 200).replace(" ", "$$$ "),
    103: generate_text(5, 195),
    104: f"{PASSAGE}\n{generate_text(104, 200)}",
    105: PASSAGE,
    106: f"{generate_text(106, 200)} {ITEM}",
    107: None,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in (CLEAN_DOCUMENTS | BAD_DOCUMENTS).items()
        ],
        "labels": [*((doc_id, 1, 0) for doc_id in CLEAN_DOCUMENTS), (102, 0, 0)],
        "benchmark": [(0, ITEM)],
    }
    return write_corpus(tmp_path_factory.mktemp("planted"), tables)


def test_each_stage_drops_expected_documents(spark, folder):
    docs, dropped_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.join(output_df, "doc_id", "left_anti").collect()
            }
        )
        docs = output_df
    assert dropped_ids == [{101, 102, 107}, {103}, {105}, {106}]
    assert {row.doc_id: row.text for row in docs.collect()} == CLEAN_DOCUMENTS | {
        104: generate_text(104, 200)
    }
    assert all(row.n_chars == len(row.text) for row in docs.collect())


def test_full_pipeline_packs_retained_documents(spark, folder, corpora):
    assert {
        segment.doc_id for segment in corpus_pipeline.run(spark, folder).collect()
    } == {*CLEAN_DOCUMENTS, 104}
    assert {
        segment.doc_id
        for segment in corpus_pipeline.run(spark, corpora["odd"]).collect()
    } == {10}
    assert corpus_pipeline.run(spark, corpora["empty"]).isEmpty()


def test_handles_duplicate_rows_and_null_ids(spark, folder):
    clean_text = CLEAN_DOCUMENTS[0]
    contaminated_text = BAD_DOCUMENTS[106]
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (None, contaminated_text),
        (2, None),
        (3, None),
    ]
    docs = create_df(spark, rows, "doc_id long, text string")
    assert_rows(corpus_pipeline.drop_near_duplicates(spark, docs, folder), rows[1:])
    assert_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, docs, folder), rows[:3] + rows[4:]
    )
