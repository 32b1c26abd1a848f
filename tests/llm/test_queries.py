"""Test the queries against reference SQL and on empty tables, and the pipeline end to end."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmill.llm import queries, queries_sql
from reelmill.llm.corpus import read_table
from reelmill.scratch import materialize
from tests.llm.support import INVALID_ID_DOCS, documents, with_conflicting_columns
from tests.support import assert_matches_sql, rows_of, sql_rows

QUERIES_WITH_SQL = [
    queries.line_frequency_quality,
    queries.near_duplicate_components,
    queries.url_verdicts,
    queries.exact_duplicate_groups,
    queries.common_line_removal,
    queries.repeated_passage_removal,
]
QUERIES_WITHOUT_SQL = [
    queries.balanced_shards,
    queries.toxicity_scores,
    queries.source_mix,
    queries.packed_pieces,
]


def _sql(query) -> str:
    return getattr(queries_sql, query.__name__.upper())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample, query):
    assert assert_matches_sql(query(spark, sample), _sql(query), sample) > 0


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_cluster_plans(
    spark, awkward_corpus, cluster_plans, query
):
    assert (
        assert_matches_sql(query(spark, awkward_corpus), _sql(query), awkward_corpus)
        > 0
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_returns_no_rows_for_empty_tables(spark, awkward_corpus, tmp_path, query):
    for path in Path(awkward_corpus).iterdir():
        pq.write_table(pq.read_table(path).slice(0, 0), tmp_path / path.name)
    assert rows_of(query(spark, str(tmp_path))) == []


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    tables = [read_table(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], sample)))
    raw_df, non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        tables
    )
    assert all(table.dtypes == raw_df.dtypes for table in tables[:-1])
    assert (
        set(rows_of(mixed_df))
        < set(rows_of(near_deduped_df))
        < set(rows_of(non_toxic_df))
        < set(rows_of(raw_df))
    )

    def query_expected_ids(sql: str, condition: str, docs) -> list[tuple]:
        pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
        return sql_rows(f"SELECT doc_id FROM ({sql}) WHERE {condition}", str(tmp_path))

    exact_sql = queries_sql.EXACT_DUPLICATE_GROUPS
    near_sql = queries_sql.NEAR_DUPLICATE_COMPONENTS
    assert rows_of(exact_deduped_df, "doc_id") == query_expected_ids(
        exact_sql, "kept", non_toxic_df
    )
    assert rows_of(near_deduped_df, "doc_id") == query_expected_ids(
        near_sql, "doc_id = component_id", exact_deduped_df
    )
    assert max(Counter(rows_of(mixed_df, "doc_id")).values()) == 3
    assert rows_of(packed_df.filter("start = 0"), "doc_id") == rows_of(
        mixed_df, "doc_id"
    )


def test_cli_packs_edge_case_documents_into_sequences(
    spark, awkward_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", awkward_corpus, str(tmp_path / "out")]
    )
    corpus_pipeline.main()
    assert set(map(len, pq.read_table(tmp_path / "out")["ids"].to_pylist())) == {
        4 * 4096
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_invalid_rows_conflicting_columns_and_empty_input(
    spark, awkward_corpus, name, stage
):
    all_ids = [1, 1, 2, 2, 3, 4, None]
    expected = {"toxicity": all_ids, "mixing": [1, 2, 4], "packing": all_ids}
    # These bytes are intentionally invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 4L AS doc_id, string(X'61FF2062') AS text, string(NULL) AS source"
    )
    docs = with_conflicting_columns(
        documents(spark, INVALID_ID_DOCS).union(malformed_df)
    )
    result_df = stage(spark, docs, awkward_corpus)
    assert rows_of(result_df, "doc_id") == list(zip(expected.get(name, [1, 2, 3, 4])))
    assert name == "packing" or result_df.columns == docs.columns
    assert rows_of(stage(spark, docs.limit(0), awkward_corpus)) == []
