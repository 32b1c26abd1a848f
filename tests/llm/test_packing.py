"""Tests for tokenization and sequence packing. Prompts and answers are synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm.packing import SequenceLimits, assemble_sequences, pack_sequences
from reelmill.llm.queries import TOKENIZER_FILE, pack_training_segments
from reelmill.llm.tokens import TokenEncoder
from tests.llm.support import (
    INVALID_ID_DOCS,
    edge_case_texts,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def _tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_encoders(name: str) -> tuple[Tokenizer, TokenEncoder]:
    return Tokenizer.from_file(_tokenizer_path(name)), TokenEncoder(
        Path(_tokenizer_path(name)).read_text("utf-8")
    )


def _ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return _load_encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def _sequence_stats(segments: list) -> np.ndarray:
    """Return token, segment and loss-token counts per sequence, asserting there are no gaps."""
    stats = defaultdict(lambda: np.zeros(3, int))
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == stats[segment.sequence_id][0]
        assert len(segment.ids) == 4 * segment.length > 0
        stats[segment.sequence_id] += segment.length, 1, segment.loss_tokens
    return np.array(list(stats.values()))


SPACES = [" ", " ", "\n", "\x0b", "\x1c", "\xa0"]
LETTERS = ["'s", "e", "J", "ß", "Word", "́", "̌", "Σ", ".", ","]
FRAGMENTS = st.sampled_from([*SPACES, *LETTERS, "<|endoftext|>", "<|ENDOFTEXT|>"])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(name, texts):
    encoded = _load_encoders(name)[1].encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [_ids(text, name) for text in texts]


def test_documents_round_trip_through_densely_packed_sequences(spark, cluster_plans):
    rng = random.Random(1)
    texts = edge_case_texts() + [
        random_text(rng, rng.randrange(60)) for _ in range(2200)
    ]
    texts += ["x " * 2100] * 100
    segments = pack_training_segments(documents(spark, texts)).collect()
    restored = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(restored[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(segment.ids)
        restored[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert restored == {doc_id: [*_ids(text), 2] for doc_id, text in enumerate(texts)}
    assert all(
        segment.doc_tokens == len(restored[segment.doc_id]) for segment in segments
    )
    stats = _sequence_stats(segments)
    assert (stats <= SequenceLimits()).all() and stats[:, 0].mean() > 0.985 * 4096


def test_packs_instruction_examples_unsplit_within_all_limits(spark):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=100)
    sizes = [(rng.randrange(60), rng.randrange(30)) for _ in range(600)]
    rows = [
        (n, "yes " * answer_len, "why " * prompt_len)
        for n, (prompt_len, answer_len) in enumerate(sizes)
    ]
    segments = pack_sequences(
        documents(spark, rows), _tokenizer_path(), 2, limits, prompt="source"
    ).collect()
    expected = [
        (prompt_len + answer_len + 1, answer_len + 1)
        for prompt_len, answer_len in sizes
    ]
    assert [
        (segment.length, segment.loss_tokens) for segment in sorted(segments)
    ] == expected
    stats = _sequence_stats(segments)
    assert (stats <= limits).all() and len(stats) <= 1.25 * (
        stats.sum(axis=0) / limits
    ).max()


def test_splits_example_at_loss_token_limit_and_assembles_sequences(spark):
    docs = documents(spark, [(7, "c d e", "a b")])
    segments_df = pack_sequences(
        docs, _tokenizer_path(), 2, SequenceLimits(6, 4, 3), prompt="source"
    )
    first, second = sorted(
        assemble_sequences(segments_df, tokens=6, pad_id=9).collect()
    )
    assert np.frombuffer(first.ids, "<u4").tolist() == [*_ids("a b c d e"), 9]
    assert np.frombuffer(second.ids, "<u4").tolist() == [2, 9, 9, 9, 9, 9]
    assert first.segments + second.segments == [(7, 5, 3), (7, 1, 1)]


def test_packs_every_row_including_null_and_duplicate_ids(spark):
    segments_df = pack_training_segments(
        with_conflicting_columns(documents(spark, INVALID_ID_DOCS))
    )
    expected = Counter(
        (doc_id, len(_ids(text)) + 1) for doc_id, text in INVALID_ID_DOCS
    )
    assert Counter(rows_of(segments_df, "doc_id", "length")) == expected
