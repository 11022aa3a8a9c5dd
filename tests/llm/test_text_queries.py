"""Every text query runs on sample, edge-case and empty corpora, and matches its reference SQL if it has any."""

import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cupel.llm import queries
from cupel.scratch import store
from tests.llm.support import assert_matches_named_query
from tests.support import physical_plan

CORPORA = ("sample", "odd", "empty")
PER_ROW_QUERIES = {
    queries.quality_verdicts: "documents",
    queries.document_licenses: "documents",
    queries.toxicity_scores: "documents",
    queries.page_texts: "pages",
    queries.repeated_passages: "documents",
    queries.url_verdicts: "pages",
    queries.language_model_scores: "documents",
    queries.near_duplicate_components: "documents",
}
SQL_NAME_BY_QUERY = {
    queries.quality_verdicts: "base_quality_counts",
    queries.repeated_passages: "repeated_passages",
    queries.url_verdicts: "url_verdicts",
    queries.language_model_scores: "unigram_scores",
}


@pytest.fixture(scope="module")
def result(spark, corpora) -> Iterator[Callable[[Callable, str], DataFrame]]:
    """Yield a lookup of materialized results by query and corpus. Queries run concurrently to avoid idle cores."""
    with ThreadPoolExecutor(6) as pool:
        cases = [(query, corpus) for query in PER_ROW_QUERIES for corpus in CORPORA]
        futures = {
            case: pool.submit(
                lambda query, name: store(query(spark, corpora[name])), *case
            )
            for case in cases
        }
        yield lambda *case: futures[case].result()


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_returns_one_result_per_input_row(spark, corpora, result, query, corpus):
    result_df = result(query, corpus)
    input_df = queries.read_table(spark, corpora[corpus], PER_ROW_QUERIES[query])
    assert sorted(row[0] for row in result_df.collect()) == sorted(
        row[0] for row in input_df.collect()
    )
    assert all(
        None not in row
        for row in result_df.drop("url", "rule", "spam_word", "category").collect()
    )


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(corpora, result, query, corpus):
    training_ids = pa.table(
        {
            "doc_id": [
                doc_id
                for doc_id in range(-9, 999)
                if zlib.crc32(b"%d" % doc_id) % 5 != 1
            ]
        }
    )
    assert_matches_named_query(
        result(query, corpus),
        SQL_NAME_BY_QUERY[query],
        corpora[corpus],
        training_ids=training_ids,
    )


@pytest.mark.parametrize("query", [queries.benchmark_leaks, queries.packed_documents])
def test_other_queries_handle_edge_case_and_empty_corpora(spark, corpora, query):
    assert not query(spark, corpora["odd"]).isEmpty()
    assert query(spark, corpora["empty"]).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.document_licenses, queries.url_verdicts]
)
def test_rule_based_queries_avoid_python_udfs_and_shuffles(spark, corpora, query):
    plan = physical_plan(query(spark, corpora["sample"]))
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Exchange hash", "NestedLoop")
        if node in plan
    ]
