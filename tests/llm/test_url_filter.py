"""Tests for URL filtering. The URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from reelmill.llm.bloom_cascade import BloomCascade
from reelmill.llm.queries import url_verdicts
from reelmill.llm.url_filter import classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import rows_of

RULES_DDL = "verdict string, host string, path string"


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(50_000).selectExpr("id", "concat('key', id) AS key")
    members_df = universe_df.filter("id % 10 = 0")
    cascade = BloomCascade.build(members_df, universe_df.union(members_df))
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("id") % 10 == 0)
    ).isEmpty()
    assert (
        len(cascade.levels) > 2
        and 8 * sum(len(f.words) for f in cascade.levels) < 2 * 5000
    )
    with pytest.raises(ValueError, match="split the list"):
        BloomCascade.build(members_df, universe_df, max_bytes=100)


def test_plan_has_no_join_shuffle_python_udf_or_html_column(spark, sample):
    plan = url_verdicts(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Join", "Exchange", "Python", "html")
    )


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_handles_ties_edge_case_rules_duplicates_and_conflicting_columns(
    spark, max_bytes
):
    rules = [("allow", "A.b", "/"), ("block", "b", "/xx"), ("allow", "c", None)]
    rules += [("allow", None, "")]
    rules += [
        ("allow", "d", "/"),
        ("block", "d", "/"),
        ("block", "d", "/"),
        (None, "e", "/"),
    ]
    urls = ["x://a.b/xx", "x://a.b/y", "x://a.b/y", "x://w.c", "x://d/", "x://e/", None]
    rows = [(None, url, 7) for url in urls]
    pages_df = spark.createDataFrame(rows, "page_id int, url string, host int")
    rules = spark.createDataFrame(rules, RULES_DDL)
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), rules, "block", max_bytes
    )
    assert rows_of(classified_df, "host", "rule", "verdict") == [
        ("", None, "block"),
        ("a.b", "a.b/", "allow"),
        ("a.b", "a.b/", "allow"),
        ("a.b", "b/xx", "block"),
        ("d", "d/", "block"),
        ("e", None, "block"),
        ("w.c", "c", "allow"),
    ]
    unmatched_df = classify_urls(pages_df, spark.createDataFrame([], RULES_DDL))
    assert rows_of(unmatched_df, "rule", "verdict") == [(None, "allow")] * len(urls)
