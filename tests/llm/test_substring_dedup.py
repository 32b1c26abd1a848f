import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.substring_dedup import remove_spans, repeated_spans
from reelmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    INVALID_ID_DOCS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def _expected_duplicate_positions(texts: list[str], width: int) -> set[tuple[int, int]]:
    """Return (doc_id, position) for every word in an n-gram seen in an earlier document."""
    first_doc_ids, positions = {}, set()
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + width]), doc_id)
                < doc_id
            ):
                positions.update((doc_id, start + offset) for offset in range(width))
    return positions


def _expand_spans(spans) -> list[tuple[int, int]]:
    return [(doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=20).map(" ".join), min_size=1), st.integers(1, 5)
)
def test_suffix_automaton_matches_brute_force(texts, width):
    columns = pa.array(range(len(texts))), pa.array(texts)
    matches = SuffixAutomaton(*columns).maximal_matches(*columns, width)
    assert set(_expand_spans(matches)) == _expected_duplicate_positions(texts, width)


@pytest.mark.parametrize(("width", "broadcast_shards"), [(50, 2), (9, 0), (1, 99)])
def test_spans_across_shards_match_brute_force(
    spark, cluster_plans, width, broadcast_shards
):
    rng = random.Random(1)
    passages = [random_text(rng, num_words) for num_words in (49, 50, 51, 80, 300)]
    texts = [random_text(rng, 60, vocabulary=2) for _ in range(10)]
    for _ in range(60):
        parts = [
            apply_random_edits(rng, p, rng.randrange(2))
            for p in rng.choices(passages, k=3)
        ]
        texts.append(f" {random_text(rng, rng.randrange(3))}\n".join(parts))
    spans = rows_of(
        repeated_spans(documents(spark, texts), width, 2000, broadcast_shards)
    )
    assert _expand_spans(spans) == sorted(_expected_duplicate_positions(texts, width))


def test_handles_invalid_ids_and_conflicting_columns_and_preserves_whitespace(spark):
    docs = with_conflicting_columns(
        documents(spark, [*INVALID_ID_DOCS, (4, "no id,\n\nthe\tgreater  end\n")])
    )
    cleaned_df = remove_spans(docs, repeated_spans(docs, min_words=2))
    assert rows_of(cleaned_df, "doc_id", "text", "n_words", "n_removed", "words") == [
        (1, "twice", 1, 0, "mine"),
        (2, "the greater", 2, 0, "mine"),
        (3, None, 0, 0, "mine"),
        (4, "no id,\n\nend\n", 5, 2, "mine"),
    ]
