import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from reelmill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from reelmill.llm.queries import plan_training_mix
from tests.llm.support import (
    INVALID_ID_DOCS,
    edge_case_texts,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def _expected_source_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_reach_targets_using_full_epochs_first(spark, cluster_plans):
    rng = random.Random(1)
    shares = {
        "hot": 60,
        "Z": 1,
        "é": 3,
        "\uffff": 20,
        "\N{CLAPPER BOARD}": 9,
        "": 1,
        None: 30,
    }
    rows = [(-1, None, "blank")] + [
        (-2 - n, text, "odd") for n, text in enumerate(edge_case_texts())
    ]
    for n, source in enumerate(rng.choices(list(shares), shares.values(), k=3000)):
        rows.append((n, random_text(rng, rng.randrange(60)), source))
    plan_rows = rows_of(plan_training_mix(documents(spark, rows)))
    assert plan_rows == rows_of(plan_training_mix(documents(spark, rows, parts=5)))

    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = _expected_source_targets(sizes)
    for (_, text, source), plan_row in zip(sorted(rows), plan_rows, strict=True):
        _, size, source_size, target, words, copies = plan_row
        assert (size, source_size, words) == (
            len(words_of(text)),
            sizes[source],
            copies * size,
        )
        assert target == pytest.approx(targets[source]) and copies <= 3
        assert copies - target // source_size in (0, 1) if size else copies == 0
        sampled_words[source] += words
        max_doc_size[source] = max(max_doc_size[source], size)
    assert all(
        abs(sampled_words[s] - targets[s]) <= max_doc_size[s] / 2 for s in targets
    )


def test_sampling_probability_is_weighted_by_quality(spark):
    docs = documents(spark, ["word"] * 9000)
    quality = expr("array(1, 4, NULL)[int(doc_id % 3)]")
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, [1]), share=0.05, quality=quality
    )
    counts = Counter(
        doc_id % 3 for (doc_id,) in rows_of(plan_df.filter("copies = 1"), "doc_id")
    )
    assert counts.total() == 450 and counts[2] == 0 and 3 < counts[1] / counts[0] < 5


def test_handles_invalid_ids_conflicting_columns_and_missing_source_weight(spark):
    docs = with_conflicting_columns(
        documents(spark, [*INVALID_ID_DOCS, (4, "not wanted here", "other")])
    )
    weights_df = spark.createDataFrame(
        [(None, 0.5), ("absent", 9.0)], "source string, weight double"
    )
    mixed_df = apply_mix(docs, plan_mix(docs, weights_df))
    assert mixed_df.columns == docs.columns
    assert (
        rows_of(mixed_df, "doc_id", "copies") == [(1, "mine")] * 2 + [(2, "mine")] * 2
    )
