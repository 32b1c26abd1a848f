"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

Given the document-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise intersection
sizes. Only blocks in which a pair can reach the threshold ``t`` are computed, with no false
negatives:

1. Deduplicate identical rows. Drop columns with a single entry, which cannot contribute to an
   overlap, then drop rows of size ``n`` with fewer than ``t * n`` remaining entries.
2. Apply prefix filtering. With columns sorted by ascending frequency, two similar rows must share
   a column before the last ``t * n - 1`` entries of either. These prefix columns are grouped into
   blocks, each identified by the first row that contains them.
3. Multiply each block tile by tile, keeping pairs whose overlap is at least ``t / (1 + t)`` of
   their combined size. A tile returns link counts and a spanning forest instead of pairs.
4. In multi-tile blocks, rows close enough to a common centroid are guaranteed to be linked, so the
   tiles among them are skipped. Large clusters of near-identical documents thus take linear time.
   Less similar ones still need pairwise products to count their links, spread over many tasks.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from reelmill.llm.batches import (
    TokenizedBatch,
    hash_pair,
    map_batches,
    map_groups,
    lengths_to_offsets,
    sliding_reduce,
    expand_ranges,
)
from reelmill.llm.corpus import corpus_pass, join_by_id, deduplicate_by_doc_id
from reelmill.llm.postings import Postings, find_shared_postings
from reelmill.llm.sparse import label_components, overlap_counts
from reelmill.operators.graph import connected_components
from reelmill.scratch import materialize, release

# Entries per unit of row load. A row counts as ceil(entries / _ROW_ENTRIES) rows of a tile.
_ROW_ENTRIES = 512


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, padding short texts to one shingle."""
    words = TokenizedBatch.of(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(np.maximum(words.counts, shingle_words))
    padded = np.zeros(offsets[-1], np.int64)
    padded[expand_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = sliding_reduce(padded, shingle_words, hash_pair)
    ends = np.where(words.counts > 0, offsets[1:] - shingle_words + 1, offsets[:-1])
    sorted_hashes = (np.sort(shingles[start:end]) for start, end in zip(offsets, ends))
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
        sizes = [len(s) for s in shingle_sets]
        digests = [xxh3_128_digest(s) for s in shingle_sets]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sizes, "signature": digests}
        )

    return map_batches(
        texts, hash_batch, "doc_id bigint, size bigint, signature binary"
    )


def _build_shingle_matrix(
    texts: DataFrame, distinct_sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return candidate rows of ``distinct_sets`` with their shared ``columns``, rarest first."""

    def extract_postings(batch: pa.RecordBatch) -> Postings:
        shingle_sets = _build_shingle_sets(batch["text"], shingle_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), [len(s) for s in shingle_sets])
        return {"key": np.concatenate(shingle_sets), "doc_id": doc_ids}

    expected_postings = distinct_sets.agg(expr("sum(size * copies)")).first()[0] or 0
    shared_postings = materialize(
        find_shared_postings(texts, extract_postings, expected_postings).select(
            "doc_id", "key"
        )
    )
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(f"(size * {numerator} + {denominator} - 1) div {denominator}")
    shared_counts = distinct_sets.drop("signature").join(
        shared_postings.groupBy("doc_id").count(), "doc_id"
    )
    candidates = materialize(
        shared_counts.filter(col("count") >= min_overlap).drop("count")
    )
    entries = materialize(
        shared_postings.join(candidates, "doc_id", "left_semi").distinct()
    )
    release(shared_postings)

    frequencies = materialize(entries.groupBy("key").count().filter("count > 1"))
    keys_by_frequency = sort_array(collect_list(struct("count", "key"))).key.alias(
        "columns"
    )
    rows = entries.join(frequencies, "key").groupBy("doc_id").agg(keys_by_frequency)
    prefix_length = (F.size("columns") - min_overlap + 1).cast("int")
    load = ceil(F.size("columns") / _ROW_ENTRIES)
    matrix = rows.join(candidates, "doc_id").withColumns(
        {"prefix": prefix_length, "load": load}
    )
    return matrix.filter("prefix > 0")


def _with_blocks(matrix: DataFrame) -> DataFrame:
    """Add ``blocks``, the IDs of the blocks that contain each row's prefix columns."""
    prefix_keys = matrix.select(
        "doc_id", explode(F.slice("columns", 1, "prefix")).alias("key")
    )
    key_blocks = prefix_keys.groupBy("key").agg(
        F.min("doc_id").alias("block"), count("*").alias("rows")
    )
    blocks_by_doc = prefix_keys.join(
        materialize(key_blocks.filter("rows > 1")), "key"
    ).groupBy("doc_id")
    return matrix.join(
        blocks_by_doc.agg(collect_set("block").alias("blocks")), "doc_id"
    ).drop("prefix")


def _explode_blocks(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", explode("blocks"))


def _with_cliques(rows: DataFrame, threshold: Fraction, tile_rows: int) -> DataFrame:
    """Add a ``clique`` ID shared by rows of oversized blocks that are guaranteed to be linked.

    A clique's centroid consists of the columns present in most rows of a block. Two rows with ``a``
    and ``b`` of its ``c`` columns share at least ``a + b - c`` columns. Any two rows are therefore
    linked if, for each of them, ``a - c / 2`` is at least ``t / (1 + t)`` of its size.
    """
    block_loads = (
        _explode_blocks(rows).groupBy("block").agg(F.sum("load").alias("total"))
    )
    oversized_blocks = materialize(block_loads.filter(col("total") > tile_rows))
    if oversized_blocks.isEmpty():
        return rows.withColumn("clique", lit(None).cast("bigint"))
    largest_block = F.max(struct("total", "block")).block.alias("clique")
    assignments = (
        _explode_blocks(rows)
        .join(oversized_blocks, "block")
        .groupBy("doc_id")
        .agg(largest_block)
    )
    candidates = materialize(rows.join(assignments, "doc_id"))
    key_groups = candidates.select("clique", explode("columns").alias("key")).groupBy(
        "clique", "key"
    )
    centroids = (
        key_groups.count()
        .join(
            materialize(candidates.groupBy("clique").agg(count("*").alias("voters"))),
            "clique",
        )
        .filter("2 * count > voters")
        .groupBy("clique")
        .agg(collect_list("key").alias("centre"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    overlap = F.size(array_intersect("columns", "centre")).cast("bigint")
    is_near_centroid = (2 * overlap - F.size("centre")) * (
        numerator + denominator
    ) >= 2 * numerator * col("size")
    cliques = (
        candidates.join(materialize(centroids), "clique")
        .filter(is_near_centroid)
        .select("doc_id", "clique")
    )
    return materialize(rows.join(cliques, "doc_id", "left"))


def _assign_tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each row to its tiles ``(block, low, high)``, each a pair of strips of a block.

    The largest clique of an oversized block (its core) occupies the last strips, which are never
    paired with each other.
    """
    clique_loads = (
        _explode_blocks(rows)
        .groupBy("block", "clique")
        .agg(F.sum("load").alias("load"))
    )
    core = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    core_load = coalesce(core.load, lit(0))
    layouts = clique_loads.groupBy("block").agg(
        core.clique.alias("core"),
        ceil((F.sum("load") - core_load) / tile_rows).alias("strips"),
        ceil(core_load / tile_rows).alias("core_strips"),
        (F.sum("load") > tile_rows).alias("crowded"),
    )
    in_core = col("clique") == col("core")
    doc_hash = xxhash64("doc_id")
    n_strips = coalesce("strips", lit(1))
    n_core_strips = coalesce("core_strips", lit(0))
    strip = when(in_core, n_strips + pmod(doc_hash, n_core_strips)).otherwise(
        pmod(doc_hash, n_strips)
    )
    n_paired_strips = when(in_core, n_strips).otherwise(n_strips + n_core_strips)
    return (
        _explode_blocks(rows)
        .join(materialize(layouts.filter("crowded")), "block", "left")
        .filter(n_paired_strips > 0)
        .withColumn("other", explode(sequence(lit(0), n_paired_strips - 1)))
        .select(
            *("block", "doc_id", "size", "copies", "clique", "columns"),
            F.filter("blocks", lambda block: block < col("block")).alias(
                "earlier_blocks"
            ),
            strip.alias("strip"),
            least(strip, "other").alias("low"),
            greatest(strip, "other").alias("high"),
        )
    )


def _compute_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the ``links`` count and component root ``dst`` of each linked row in a tile."""
    (rows,) = tile.combine_chunks().to_batches()
    ids, size, copies, strip = (
        rows[c].to_numpy() for c in ("doc_id", "size", "copies", "strip")
    )
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    left = np.flatnonzero(strip == low)
    right = np.flatnonzero(strip == high)

    def count_overlaps(column: str) -> np.ndarray:
        return overlap_counts(rows[column].take(left), rows[column].take(right))

    numerator, denominator = threshold.as_integer_ratio()
    is_match = count_overlaps("columns") * (
        numerator + denominator
    ) >= numerator * np.add.outer(size[left], size[right])
    # Count each pair only in its first shared block. Pairs within a clique are counted separately.
    is_match &= count_overlaps("earlier_blocks") == 0
    src_idx, dst_idx = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    src_idx, dst_idx = left[src_idx], right[dst_idx]
    outside_clique = pc.not_equal(
        rows["clique"].take(src_idx), rows["clique"].take(dst_idx)
    ).fill_null(True)
    src_idx, dst_idx = (
        idx[outside_clique.to_numpy(zero_copy_only=False)] for idx in (src_idx, dst_idx)
    )

    links = np.zeros(len(rows), np.int64)
    np.add.at(links, src_idx, copies[dst_idx])
    np.add.at(links, dst_idx, copies[src_idx])
    roots = ids[label_components(len(rows), src_idx, dst_idx)]
    return pa.table({"src": ids, "dst": roots, "links": links}).filter(links > 0)


def _links(rows: DataFrame, threshold: Fraction, tile_rows: int) -> DataFrame:
    tile_links = map_groups(
        _assign_tiles(rows, tile_rows),
        ["block", "low", "high"],
        lambda tile: _compute_tile_links(tile, threshold),
        "src bigint, dst bigint, links bigint",
    )
    members = rows.filter("clique IS NOT NULL")
    totals = members.groupBy("clique").agg(
        F.min("doc_id").alias("dst"), F.sum("copies").alias("n")
    )
    clique_links = members.join(materialize(totals), "clique")
    return tile_links.union(
        clique_links.selectExpr("doc_id AS src", "dst", "n - copies AS links")
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Return the ``component_id`` and total ``links`` of each distinct row that has a link."""
    labels = materialize(connected_components(links.select("src", "dst")))
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    link_counts = links.groupBy(col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = labels.join(component_ids, "label").join(link_counts, "node")
    return nodes.select(col("node").alias("doc_id"), "component_id", "links")


@corpus_pass
def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_rows: int = 1024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the connected component)
    and ``n_links`` (the number of other documents directly linked to this one).

    ASCII letters are lowercased, and the threshold is inclusive. A text with fewer than
    ``shingle_words`` words forms one shingle, null or blank texts have no shingles or links, and
    long texts are not truncated. IDs are handled by :func:`deduplicate_by_doc_id`, empty input
    yields empty output, and other columns are ignored. ``tile_rows`` bounds per-task memory and
    does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = deduplicate_by_doc_id(docs).select(col("doc_id").cast("bigint"), "text")
    signatures = materialize(_compute_signatures(texts, shingle_words))
    distinct_sets = materialize(
        signatures.groupBy("signature", "size").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    rows = materialize(
        _with_blocks(
            materialize(
                _build_shingle_matrix(
                    texts, distinct_sets, shingle_words, exact_threshold
                )
            )
        )
    )
    links = materialize(
        _links(
            _with_cliques(rows, exact_threshold, tile_rows), exact_threshold, tile_rows
        )
    )
    labeled_sets = distinct_sets.filter("size > 0").join(
        _find_components(links), "doc_id", "left"
    )
    signature_components = labeled_sets.selectExpr(
        "signature",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return signatures.join(
        materialize(signature_components), "signature", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-ID document of each :func:`jaccard_components` component, unchanged."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = jaccard_components(docs, threshold, shingle_words).filter(
        "doc_id != component_id"
    )
    return join_by_id(docs, duplicates.select("doc_id"), "left_anti")
