"""Remove long word sequences that also appear in an earlier document, using suffix automata.

Matching the whole corpus against itself would take quadratic time, so hashes first select the
candidates to compare. Hashes are only used for routing; the automata match on the actual words.

1. Each window has an anchor (minimizer), the lowest hash of its half-length n-grams, so equal
   windows have equal anchors. Consecutive windows whose anchors also appear in another document
   become candidate passages.
2. Window hashes identify the earlier source passages that each passage must be matched against.
   The sources are hash-partitioned into shards of bounded size, with one automaton per shard.
3. The most heavily probed automata are broadcast, so their probe passages need no shuffle. The
   other shards are replicated across lanes (salt buckets) according to probe volume and shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    when,
    xxhash64,
    zip_with,
)

from reelmill.llm.batches import (
    TokenizedBatch,
    hash_pair,
    lists,
    map_batches,
    map_groups,
    find_runs,
    sliding_reduce,
    expand_ranges,
)
from reelmill.llm.corpus import (
    annotate_documents,
    corpus_pass,
    join_by_id,
    deduplicate_by_doc_id,
)
from reelmill.llm.postings import Postings, find_shared_postings
from reelmill.llm.suffix_automaton import SuffixAutomaton
from reelmill.llm.text import (
    WHITESPACE,
    WORD_PATTERN,
    evaluate_once,
    null_to_empty,
    words,
)
from reelmill.scratch import materialize

_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
_PASSAGE_WINDOWS = 2048
_BYTES_PER_WORD = 5
# Probe text per lane, in multiples of the shard size, to amortize rebuilding the automaton.
_LANE_SHARDS = 8


def _compute_anchors(
    tokenized: TokenizedBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, position and batch row index of every window."""
    half_width = (width + 1) // 2
    min_hashes = sliding_reduce(
        sliding_reduce(tokenized.hashes(), half_width, hash_pair),
        width - half_width + 1,
        np.minimum,
    )
    positions, rows = tokenized.windows(width)
    return min_hashes[positions], positions, rows


def _find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``text`` and ``start`` of passages covering every window shared by documents."""

    def build_anchor_postings(batch: pa.RecordBatch) -> Postings:
        anchors, _, rows = _compute_anchors(TokenizedBatch.of(batch["text"]), width)
        run_starts, _ = find_runs(anchors, rows)
        return {
            "key": anchors[run_starts],
            "doc_id": batch["doc_id"].to_numpy()[rows[run_starts]],
        }

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenized = TokenizedBatch.of(batch["text"])
        anchors, positions, rows = _compute_anchors(tokenized, width)
        is_shared = pc.is_in(anchors, batch["keys"].flatten()).to_numpy(
            zero_copy_only=False
        )
        positions = positions[is_shared]
        rows = rows[is_shared]
        word_offsets = positions - tokenized.starts[rows]
        run_starts, window_counts = find_runs(
            positions - np.arange(len(rows)), rows, word_offsets // _PASSAGE_WINDOWS
        )
        lengths = window_counts + width - 1
        passage_words = tokenized.vocabulary.take(
            tokenized.codes[expand_ranges(positions[run_starts], lengths)]
        )
        passage_texts = pc.binary_join(lists(passage_words, lengths), " ")
        doc_ids = batch["doc_id"].take(rows[run_starts])
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": word_offsets[run_starts],
                "text": passage_texts,
            }
        )

    shared_postings = find_shared_postings(
        texts,
        build_anchor_postings,
        _total_text_bytes(texts) / _BYTES_PER_WORD * 4 / width,
    )
    shared_anchors = materialize(
        shared_postings.groupBy("doc_id").agg(collect_set("key").alias("keys"))
    )
    return map_batches(
        join_by_id(texts, shared_anchors),
        extract_passages,
        "doc_id bigint, start bigint, text string",
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _find_passage_dependencies(passages: DataFrame, width: int) -> DataFrame:
    """Pair each passage with earlier passages that together cover its previously seen windows."""

    def build_window_postings(batch: pa.RecordBatch) -> Postings:
        tokenized = TokenizedBatch.of(batch["text"])
        positions, rows = tokenized.windows(width)
        passage_keys = {
            name: batch[name].to_numpy()[rows] for name in ("doc_id", "start")
        }
        return {
            "key": sliding_reduce(tokenized.hashes(), width, hash_pair)[positions],
            **passage_keys,
        }

    estimated_postings = _total_text_bytes(passages) / _BYTES_PER_WORD
    shared_postings = find_shared_postings(
        passages, build_window_postings, estimated_postings, ["start"]
    )
    return shared_postings.filter("first_doc_id < doc_id").drop("key").distinct()


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(
        shard["doc_id"].combine_chunks(), shard["text"].combine_chunks()
    )


def _match_spans(automaton: SuffixAutomaton, probes: pa.Table, width: int) -> pa.Table:
    doc_ids, starts, texts = (
        probes[name].combine_chunks() for name in ("doc_id", "start", "text")
    )
    matches = np.array(list(automaton.maximal_matches(doc_ids, texts, width)), np.int64)
    rows, start, end = matches.reshape(-1, 3).T
    offsets = starts.to_numpy()[rows]
    return pa.table(
        {"doc_id": doc_ids.take(rows), "start": offsets + start, "end": offsets + end}
    )


def _match_by_broadcast(sources: DataFrame, probes: DataFrame, width: int) -> DataFrame:
    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "built": [pickle.dumps(_build_automaton(shard))],
            }
        )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = lru_cache(maxsize=1)(
            lambda shard_id: pickle.loads(automata.value[shard_id])
        )
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, count in zip(*find_runs(shard_ids)):
                shard_probes = pa.table(batch.slice(start, count))
                yield from _match_spans(
                    load_automaton(shard_ids[start]), shard_probes, width
                ).to_batches()

    pickled_automata = map_groups(
        sources, ["shard"], build_pickled_automaton, "shard int, built binary"
    )
    automata = sources.sparkSession.sparkContext.broadcast(
        dict(pickled_automata.collect())
    )
    return probes.sortWithinPartitions("shard").mapInArrow(match_batches, _SPANS_SCHEMA)


def _match_by_shuffle(sources: DataFrame, probes: DataFrame, width: int) -> DataFrame:
    def match_lane(lane: pa.Table) -> pa.Table:
        automaton = _build_automaton(lane.filter(pc.invert(lane["reads"])))
        return _match_spans(automaton, lane.filter(lane["reads"]), width)

    explode_lanes_expr = "explode(sequence(0, lanes - 1)) AS lane"
    replicated_sources = sources.selectExpr("*", explode_lanes_expr, "false AS reads")
    salted_probes = probes.selectExpr(
        "*", "pmod(xxhash64(start, doc_id), lanes) AS lane", "true AS reads"
    )
    return map_groups(
        replicated_sources.unionByName(salted_probes),
        ["shard", "lane"],
        match_lane,
        _SPANS_SCHEMA,
    )


def _merged(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


@corpus_pass
def repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_bytes: int = 1 << 19,
    broadcast_shards: int = 8,
) -> DataFrame:
    """Find spans covered by ``min_words``-word sequences that also appear in a lower ``doc_id``.

    Returns ``doc_id``, ``start`` and ``end``, as zero-based word offsets with an exclusive end.
    Overlapping and adjacent spans are merged. Words are compared exactly, ignoring the whitespace
    between them. Repeats within a document don't count, null and short texts have no spans, and
    long texts are not truncated. Input is deduplicated with :func:`deduplicate_by_doc_id`, empty
    input gives an empty result, and other columns are ignored. At most ``broadcast_shards``
    automata are broadcast, each built from at most twice ``shard_bytes`` of text; neither setting
    changes the result.
    """
    if min_words < 1:
        raise ValueError("a run has at least one word")
    texts = deduplicate_by_doc_id(docs).select(col("doc_id").cast("bigint"), "text")
    passages = materialize(_find_candidate_passages(texts, min_words))
    dependencies = materialize(_find_passage_dependencies(passages, min_words))
    source_keys = dependencies.selectExpr(
        "first_doc_id AS doc_id", "first_start AS start"
    ).distinct()
    sources = materialize(passages.join(source_keys, ["doc_id", "start"]))
    num_shards = max(1, ceil(_total_text_bytes(sources) / shard_bytes))

    def hash_to_shard(*key_cols: str) -> Column:
        return pmod(xxhash64(*key_cols), lit(num_shards)).cast("int").alias("shard")

    def sum_bytes_by_shard(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("shard").agg(F.sum(octet_length("text")).alias(alias))

    sources = sources.select("*", hash_to_shard("doc_id", "start"))
    probe_shards = dependencies.select(
        "doc_id", "start", hash_to_shard("first_doc_id", "first_start")
    ).distinct()
    probes = materialize(passages.join(probe_shards, ["doc_id", "start"]))
    shard_stats = materialize(
        sum_bytes_by_shard(sources, "held").join(
            sum_bytes_by_shard(probes, "read"), "shard"
        )
    )
    broadcast_candidates = shard_stats.filter(col("held") <= 2 * shard_bytes).orderBy(
        desc("read"), "shard"
    )
    is_broadcast = col("shard").isin(
        [row.shard for row in broadcast_candidates.take(broadcast_shards)]
    )
    num_lanes = F.ceil(col("read") / (_LANE_SHARDS * shard_bytes)).alias("lanes")
    shuffle_shards = shard_stats.filter(~is_broadcast).select("shard", num_lanes)
    broadcast_matches = _match_by_broadcast(
        sources.filter(is_broadcast), probes.filter(is_broadcast), min_words
    )
    shuffle_matches = _match_by_shuffle(
        sources.join(shuffle_shards, "shard"),
        probes.join(shuffle_shards, "shard"),
        min_words,
    )
    return _merged(broadcast_matches.unionByName(shuffle_matches))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`repeated_spans` from each ``text``.

    Each word is removed with its trailing whitespace, so the remaining text keeps its line breaks.
    Texts without spans, including nulls, are unchanged. Adds ``n_words`` (counted before removal)
    and ``n_removed``; other columns pass through.
    """

    def build_columns(doc_spans: Column) -> dict[str, Column]:
        def join_remaining_tokens(tokens: Column) -> Column:
            keep_starts = array_prepend(doc_spans.ends, 0)
            keep_ends = array_append(doc_spans.starts, size(tokens))
            segments = zip_with(
                keep_starts,
                keep_ends,
                lambda start, end: F.slice(tokens, start + 1, end - start),
            )
            return array_join(flatten(segments), "")

        tokens = regexp_extract_all(
            null_to_empty("text"), lit(f"{WORD_PATTERN}[{WHITESPACE}]*"), 0
        )
        return {
            "text": when(doc_spans.isNull(), col("text")).otherwise(
                evaluate_once(tokens, join_remaining_tokens)
            ),
            "n_words": size(words("text")).cast("bigint"),
            "n_removed": coalesce(doc_spans.words, lit(0)),
        }

    spans_by_doc = spans.groupBy("doc_id").agg(
        expr("sort_array(collect_list(int(start))) AS starts"),
        expr("sort_array(collect_list(int(end))) AS ends"),
        expr("sum(end - start) AS words"),
    )
    return annotate_documents(deduplicate_by_doc_id(docs), spans_by_doc, build_columns)
