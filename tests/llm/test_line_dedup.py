import random
from collections import Counter

import pytest

from reelmill.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tests.llm.support import INVALID_ID_DOCS, documents, with_conflicting_columns
from tests.support import rows_of


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (5, True), (39, False)]
)
def test_deduplicates_line_spanning_multiple_ranges(
    spark, cluster_plans, min_documents, keep_first
):
    rng = random.Random(1)
    pool = ["menu"] * 600 + [""] * 50 + [f"line {n}" for n in range(300)]
    corpus = [rng.choices(pool, k=rng.choice([5, 63, 64, 65, 200])) for _ in range(40)]
    doc_freq = Counter(line for lines in corpus for line in set(lines))
    seen = set()
    expected = []
    for doc_id, lines in enumerate(corpus):
        kept_lines = []
        for line in lines:
            if (
                not line
                or doc_freq[line] < min_documents
                or keep_first
                and line not in seen
            ):
                kept_lines.append(line)
            seen.add(line)
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                None,
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    docs = documents(spark, map("\n".join, corpus))
    assert (
        rows_of(apply_bitmaps(docs, keep_bitmaps(docs, min_documents, keep_first)))
        == expected
    )


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    docs = documents(spark, ["130", "\n".join(map(str, range(1000)))])
    assert rows_of(keep_bitmaps(docs)) == [(1, [(2, ~0b100)], 1)]


def test_handles_invalid_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*INVALID_ID_DOCS, (4, "TWICE\nno id\nlesser")])
    )
    assert rows_of(
        apply_bitmaps(docs, keep_bitmaps(docs)), "doc_id", "text", "key"
    ) == [
        (1, "twice", "mine"),
        (2, "the greater", "mine"),
        (3, "", "mine"),
        (4, "no id\nlesser", "mine"),
    ]
