import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import jaccard_join
from reelmill.llm.jaccard_join import drop_near_duplicates, jaccard_components
from reelmill.llm.sparse import overlap_counts
from tests.llm.support import (
    INVALID_ID_DOCS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def _brute_force(texts: list[str], threshold: Fraction, width: int) -> list[tuple]:
    words = [words_of(text) for text in texts]
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
        for w in words
    ]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if words[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingles[n]) * bool(words[n]), labels[n], degrees[n])
        for n in range(len(texts))
    ]


def test_overlap_counts_include_rare_and_common_columns():
    rng = random.Random(1)
    rows = [
        rng.sample(range(700), 90) + rng.sample(range(700, 9000), 99)
        for _ in range(150)
    ]
    expected = [
        [len(set(left) & set(right)) for right in rows[70:]] for left in rows[:70]
    ]
    assert np.array_equal(
        overlap_counts(pa.array(rows[:70]), pa.array(rows[70:])), expected
    )


@pytest.mark.parametrize(
    ("threshold", "width", "tile_rows"), [(0.75, 5, 16), (0.5, 2, 1024)]
)
def test_clusters_chains_and_ties_match_brute_force(
    spark, cluster_plans, threshold, width, tile_rows
):
    rng = random.Random(2)
    page = random_text(rng, 150)
    words = random_text(rng, 400).split()
    texts = [
        apply_random_edits(rng, page, rng.choice([0, 1, 1, 1, 2, 3, 5]))
        for _ in range(120)
    ]
    texts += [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [random_text(rng, rng.randrange(12), vocabulary=2) for _ in range(80)]
    rng.shuffle(texts)
    components_df = jaccard_components(
        documents(spark, texts), threshold, width, tile_rows
    )
    assert rows_of(components_df) == _brute_force(texts, Fraction(threshold), width)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def spy_map_groups(tiles, *args):
        row_counts.append(tiles.count())
        return map_groups(tiles, *args)

    row_counts = []
    map_groups = jaccard_join.map_groups
    page = random_text(random.Random(3), 100)
    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    docs = documents(spark, [f"{page} visitor{n}" for n in range(3000)])
    actual = rows_of(jaccard_components(docs, tile_rows=50), "component_id", "n_links")
    assert actual == [(0, 2999)] * 3000 and row_counts == [0]


def test_handles_invalid_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*INVALID_ID_DOCS, (4, "The  GREATER"), (5, None)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, "twice"), (2, "the greater"), (3, None), (5, None)]
    assert rows_of(deduped_df, "doc_id", "text") == expected
