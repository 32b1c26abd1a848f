"""Pack examples into training sequences by vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, segments and loss tokens. It is filled greedily by picking
the segment whose demand vector has the largest dot product with the remaining capacity. Segments
are shuffled once, into pools of bounded size that are packed independently.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from reelmill.llm.batches import map_groups, configure_workers
from reelmill.llm.text import sanitize_utf8
from reelmill.llm.tokens import encoder_for

_ID_TYPE = np.dtype("<u4")
_POOL_EXAMPLES, _POOL_TEXT_BYTES = 2048, 6 << 20


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class _Segment(NamedTuple):
    """A slice of an example's token IDs, whose last ``loss_tokens`` contribute to the loss."""

    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes | memoryview

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within the given capacities."""
        return min(self.length, tokens, self.length - self.loss_tokens + loss_tokens)

    def cut(self, length: int) -> tuple[_Segment, _Segment]:
        tail_length = self.length - length
        ids = memoryview(self.ids)
        tail_loss_tokens = min(self.loss_tokens, tail_length)
        byte_offset = length * _ID_TYPE.itemsize
        head = self._replace(
            length=length, loss_tokens=self.loss_tokens - tail_loss_tokens
        )
        tail = self._replace(
            length=tail_length, loss_tokens=tail_loss_tokens, start=self.start + length
        )
        # Copy the head's IDs because they are passed to Arrow, which would never release a view.
        return head._replace(ids=bytes(ids[:byte_offset])), tail._replace(
            ids=ids[byte_offset:]
        )


def _segment_schema(*extra_columns: str) -> dict[str, str]:
    return {
        name: "binary" if name == "ids" else "bigint"
        for name in (*_Segment._fields, *extra_columns)
    }


def _segment_ddl(*extra_columns: str) -> str:
    return ", ".join(
        f"{name} {dtype}" for name, dtype in _segment_schema(*extra_columns).items()
    )


def _table(rows: list[tuple], *extra_columns: str) -> pa.Table:
    arrow_types = {"binary": pa.binary(), "bigint": pa.int64()}
    columns = zip(_segment_schema(*extra_columns).items(), zip(*rows))
    return pa.table(
        {
            name: pa.array(values, arrow_types[dtype])
            for (name, dtype), values in columns
        }
    )


def _encode_segments(
    examples: DataFrame, tokenizer_definition: str, end_id: int, limits: SequenceLimits
) -> DataFrame:
    """Tokenize the examples, splitting any that exceed the limits of a single sequence."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_definition)
        doc_id_counts = Counter()
        for batch in filter(len, batches):
            encoded = encoder.encode(pa.concat_arrays([batch["prompt"], batch["text"]]))
            rows = []
            prompts = encoded[: len(batch)]
            texts = encoded[len(batch) :]
            for doc_id, prompt, text in zip(
                batch["doc_id"].to_pylist(), prompts, texts
            ):
                ids = np.concatenate([prompt, text, [end_id]]).astype(_ID_TYPE)
                remainder = _Segment(
                    doc_id, 0, len(ids), len(text) + 1, len(ids), ids.tobytes()
                )
                doc_id_counts[doc_id] += 1
                while remainder.length:
                    segment, remainder = remainder.cut(
                        remainder.fitting(limits.tokens, limits.loss_tokens)
                    )
                    rows.append((*segment, doc_id_counts[doc_id]))
            yield from _table(rows, "repeat").to_batches()

    configure_workers(examples.sparkSession)
    return examples.mapInArrow(encode, _segment_ddl("repeat"))


def _fill_sequences(
    segments: list[_Segment], limits: SequenceLimits, min_cut: int | None
) -> Iterator[list[_Segment]]:
    """Greedily pack all segments, yielding one list of segments per sequence."""
    capacity = np.array(limits)
    demands = np.array(
        [(segment.length, 1, segment.loss_tokens) for segment in segments], float
    ).T
    # Normalize each dimension by its capacity and weight it by the pool's total demand.
    weights = demands.sum(axis=1) / capacity / capacity**2
    pending = np.ones(len(segments), bool)
    while pending.any():
        available, sequence = capacity.copy(), []
        while available[0] and available[1] and pending.any():
            scores = (weights * available) @ demands
            fits = pending & (demands[0] <= available[0]) & (demands[2] <= available[2])
            best = np.argmax(np.where(fits if fits.any() else pending, scores, -1))
            length = segments[best].fitting(int(available[0]), int(available[2]))
            if not fits[best] and (min_cut is None or length < max(min_cut, 1)):
                break
            packed, segments[best] = segments[best].cut(length)
            demands[:, best] = segments[best].length, 1, segments[best].loss_tokens
            pending[best] = not fits[best]
            available -= packed.length, 1, packed.loss_tokens
            sequence.append(packed)
        yield sequence


def _pack_pool(
    pool: pa.Table, n_pools: int, limits: SequenceLimits, min_cut: int | None
) -> pa.Table:
    pool_id = pool["pool"][0].as_py()
    pool = pool.sort_by([(name, "ascending") for name in _Segment._fields])
    segments = list(
        map(_Segment, *(pool[name].to_pylist() for name in _Segment._fields))
    )
    rows = []
    for sequence_idx, sequence in enumerate(_fill_sequences(segments, limits, min_cut)):
        offset = 0
        for segment in sequence:
            rows.append((*segment, sequence_idx * n_pools + pool_id, offset))
            offset += segment.length
    return _table(rows, "sequence_id", "offset")


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | str | None = None,
    min_cut: int | None = None,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and assign every token to exactly one sequence.

    An example is its ``prompt``, which is excluded from the loss, followed by its ``text``.
    Examples that exceed ``limits`` on their own are split. If ``min_cut`` is set, segments are also
    split to fill gaps of at least that many tokens when no whole segment fits. The tokenizer file
    is only needed on the driver.

    Returns one row per segment: ``doc_id``, ``start``, ``length``, ``loss_tokens`` (counted from
    the end), ``doc_tokens``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` and
    ``offset``. A null or empty text encodes to just ``end_id``. Every row is an example, even with
    a null or duplicate ``doc_id``, so all upsampled copies in a mix are packed. Ties are broken by
    lowest ``doc_id``, empty input yields empty output, and other columns are ignored.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    examples = docs.select(
        col("doc_id").cast("bigint"),
        (lit("") if prompt is None else sanitize_utf8(prompt)).alias("prompt"),
        sanitize_utf8("text").alias("text"),
    )
    example_bytes = octet_length("prompt") + octet_length("text")
    n_examples, text_bytes = examples.agg(count("*"), F.sum(example_bytes)).first()
    n_pools = max(
        1, ceil(n_examples / _POOL_EXAMPLES), ceil((text_bytes or 0) / _POOL_TEXT_BYTES)
    )
    segments = _encode_segments(
        examples, Path(tokenizer_path).read_text("utf-8"), end_id, limits
    )
    pool_id = pmod(xxhash64("doc_id", "start", "repeat"), lit(n_pools)).cast("int")
    return map_groups(
        segments.withColumn("pool", pool_id).drop("repeat"),
        ["pool"],
        lambda pool: _pack_pool(pool, n_pools, limits, min_cut),
        _segment_ddl("sequence_id", "offset"),
    )


def assemble_sequences(
    segments: DataFrame, tokens: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_sequences` into one row per sequence.

    ``ids`` is padded to ``tokens`` tokens. The ``segments`` column lists each segment's ``doc_id``,
    ``length`` and ``loss_tokens``, from which a trainer builds its attention and loss masks.
    """
    segment = struct("doc_id", "length", "loss_tokens").alias("segment")
    sorted_segments = sort_array(collect_list(struct("offset", "ids", segment)))
    token_ids = aggregate(
        sorted_segments.ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        token_ids, tokens * _ID_TYPE.itemsize, lit(np.array(pad_id, _ID_TYPE).tobytes())
    )
    return segments.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), sorted_segments.segment.alias("segments")
    )
