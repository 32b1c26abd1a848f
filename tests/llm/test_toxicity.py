"""Tests for the toxicity classifier. The abusive words and their labels are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from reelmill.llm.corpus import read_table
from reelmill.llm.toxicity import (
    ClassifierChain,
    drop_toxic,
    score_toxicity,
    train_chain,
)
from tests.llm.support import (
    INVALID_ID_DOCS,
    edge_case_texts,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows_of, sample_dir

CATEGORIES = ["noise", "insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark) -> ClassifierChain:
    """Train with insults and threats as toxic. ``noise`` is random; about 10% of labels are null."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(900):
        noise, insult, threat = (rng.random() < 0.12 for _ in range(3))
        toxic_words = [f"blorg{rng.choice(['', 's', 'ish'])}!"] * insult + [
            "Zapyou,"
        ] * threat
        texts.append(
            " ".join([random_text(rng, rng.randrange(5, 80), 900), *toxic_words])
        )
        true_labels = (noise, insult, threat, insult or threat)
        labels.append(
            (doc_id, *(label if rng.random() < 0.9 else None for label in true_labels))
        )
    labels += [
        labels[0],
        (None, True, True, True, True),
        (9999, True, True, True, True),
    ]
    ddl = "doc_id bigint, " + ", ".join(f"{name} boolean" for name in CATEGORIES)
    training_dfs = documents(spark, texts), spark.createDataFrame(labels, ddl)
    return train_chain(*training_dfs, CATEGORIES, max_labelled=800)


def test_distinguishes_categories_in_unseen_word_forms_and_long_texts(spark, chain):
    filler = random_text(random.Random(2), 30_000, 900)
    texts = ["w1 w2", "w1 BLORGING w2", "w1 (zapyou)", filler, f"{filler} blorg"]
    scored_df = score_toxicity(documents(spark, texts), chain)
    assert rows_of(
        scored_df.selectExpr("doc_id", "p_insult > 0.5", "p_threat > 0.5", "kept")
    ) == [
        (0, False, False, True),
        (1, True, False, False),
        (2, False, True, False),
        (3, False, False, True),
        (4, True, False, False),
    ]


def test_final_classifier_weights_predictive_categories_above_noise(chain):
    noise, insult, threat = chain.weights[-1][-3:]
    assert min(insult, threat) > 2 * abs(noise)


def test_learns_word_repeated_in_two_documents_but_not_in_only_one(spark):
    rng = random.Random(3)
    toxic_suffixes = ["blorg " * 4] * 2 + ["zapyou " + "teapot " * 500] + ["zapyou"] * 9
    texts = [
        f"{random_text(rng, 30, 40)} {suffix}"
        for suffix in [*toxic_suffixes, "teapot", *[""] * 47]
    ]
    docs = documents(spark, texts)
    labels_df = docs.select(
        "doc_id", (col("doc_id") < len(toxic_suffixes)).alias("toxic")
    )
    model = train_chain(docs, labels_df, ["toxic"])
    probabilities = model.predict(
        pa.array(["w1 blorg blorg", "w1 teapot teapot"])
    ).field("toxic")
    assert [probability > 0.25 for probability in probabilities.to_pylist()] == [
        True,
        False,
    ]


def test_preserves_edge_case_rows_and_conflicting_columns(spark, chain):
    clean_df = with_conflicting_columns(
        documents(spark, [*INVALID_ID_DOCS, *edge_case_texts()])
    )
    toxic_df = with_conflicting_columns(
        documents(spark, [(None, "blorg"), (1, "zapyou")])
    )
    assert rows_of(drop_toxic(clean_df.union(toxic_df), chain)) == rows_of(clean_df)


def test_held_out_accuracy_on_sample_labels(spark):
    docs, labels_df = (
        read_table(spark, sample_dir("sf0.1"), n) for n in ("documents", "labels")
    )
    labels_df = labels_df.withColumn("junk", col("quality") == 0)
    model = train_chain(docs, labels_df.filter("doc_id % 7 > 1"), ["junk", "toxic"])
    scored_df = score_toxicity(
        docs.join(labels_df.filter("doc_id % 7 <= 1"), "doc_id"), model
    )
    keep_rates = dict(
        rows_of(scored_df.groupBy("toxic").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[0] > 0.99 and keep_rates[1] < 0.1
