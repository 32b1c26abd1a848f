"""Allow or block pages by host and path rules, without joining or shuffling the pages.

Each URL expands to candidate rule keys, each made of a verdict, a host suffix and a path prefix.
A Bloom filter cascade over the candidate keys of all pages identifies exactly which are real rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
)

from reelmill.llm.bloom_cascade import BloomCascade, FilterTooLargeError
from reelmill.llm.corpus import with_derived_columns, unique_column_name
from reelmill.llm.text import ascii_lower, null_to_empty
from reelmill.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")


def _rule_key(rule: Column) -> Column:
    return concat_ws(" ", rule.verdict, rule.rule)


def _candidate_rules(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build all rules that could match a page, for the given host label counts and path lengths."""

    def with_paths(host: Column) -> Column:
        return transform(path_prefixes, lambda path: concat(host, path))

    def with_verdicts(rule: Column) -> Column:
        length = F.length(rule).alias("length")
        text = rule.alias("rule")
        return array(
            *(struct(length, lit(v).alias("verdict"), text) for v in _VERDICTS)
        )

    def extract_substrings(sizes: list[int], substring_fn) -> Column:
        return array_distinct(transform(lit(sizes).cast("array<int>"), substring_fn))

    host_suffixes = extract_substrings(
        host_depths, lambda n: call_function("substring_index", "host", lit("."), -n)
    )
    path_prefixes = extract_substrings(path_lengths, lambda n: left("path", n))
    return flatten(
        transform(flatten(transform(host_suffixes, with_paths)), with_verdicts)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = 32 << 20,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has a ``host``, a ``path`` that is empty or starts with a slash, and a ``verdict``
    (allow or block). A rule matches its host and all subdomains if its path is a prefix of the
    URL's. The longest match wins, and block wins a tie. Unmatched URLs get the ``default`` verdict.
    Rules without a host or a valid verdict are ignored, and a null path is treated as empty. If the
    filters would exceed ``max_bytes``, which takes millions of rules, this falls back to a join
    with the same result.

    A null URL, or one without ``://``, has an empty host and path. Rows are classified
    independently, regardless of duplicates or length, and empty input gives empty output. Other
    columns pass through unless their names collide with the four new ones. ``pages`` must not
    change before the result is computed.
    """
    rules = rules.filter((col("host") != "") & col("verdict").isin(*_VERDICTS)).select(
        ascii_lower(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    candidates = _candidate_rules(sorted(host_depths), sorted(path_lengths))
    rule_keys = rules.select(
        concat_ws(" ", "verdict", concat("host", "path")).alias("key")
    )
    candidate_keys = pages.select("host", "path", explode(candidates).alias("rule"))
    candidate_keys = candidate_keys.withColumn("key", _rule_key(col("rule")))

    def build_columns(best_match: Column) -> dict[str, Column]:
        return {
            "rule": best_match.rule,
            "verdict": coalesce(best_match.verdict, lit(default)),
        }

    try:
        cascade = BloomCascade.build(rule_keys, candidate_keys, max_bytes)
    except FilterTooLargeError:
        match_col, matches = unique_column_name(pages, "best"), candidate_keys.join(
            rule_keys, "key", "left_semi"
        )
        best_matches = materialize(
            matches.groupBy("host", "path").agg(F.max("rule").alias(match_col))
        )
        return with_derived_columns(
            pages.join(best_matches, ["host", "path"], "left"),
            col(match_col),
            build_columns,
        ).drop(match_col)
    matches = F.filter(candidates, lambda rule: cascade.contains(_rule_key(rule)))
    return with_derived_columns(pages, array_max(matches), build_columns)
