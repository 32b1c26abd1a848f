"""Score toxicity with a classifier chain (Read et al., 2011) of logistic regressions.

Categories are predicted in order, and each model uses the earlier probabilities as extra features.
Training uses out-of-fold probabilities, so later models learn how reliable they are on unseen text.
The features are the words and word prefixes most strongly associated with a category. Term counting
and feature selection run in Spark; only the bounded matrix of selected terms is fitted locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from reelmill.llm.batches import (
    TokenizedBatch,
    hash_pair,
    lists,
    map_batches,
    configure_workers,
    find_runs,
    sliding_reduce,
)
from reelmill.llm.corpus import with_derived_columns, deduplicate_by_doc_id
from reelmill.llm.text import sanitize_utf8
from reelmill.operators.ranking import first_per_key, top_k
from reelmill.scratch import materialize, scratch_scope

_CELL_COLUMNS = ["term", "value"]
_STEM_LENGTHS = range(3, 8)
_LASSO, _RIDGE, _STEPS = 10.0, 0.1, 1000
# Minimum log-likelihood ratio for a candidate term. One term in 400 reaches it by chance.
_MIN_EVIDENCE = 4.0
# Minimum odds ratio for a candidate term, which excludes common words.
_MIN_ODDS_RATIO = 3
# Prior log odds of a category: about one text in twenty.
_PRIOR_LOG_ODDS = -3.0


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase tokens, treating each run of punctuation as a separate token."""
    return TokenizedBatch.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", r" \0 ")
    )


def _expand_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word's whole-word term and prefixes, with null where the word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(vocabulary, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(vocabulary, "", " "), *stems]


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse document-term matrix in coordinate (COO) format, plus a few ``dense`` columns."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedBatch, terms: pa.Array) -> _FeatureMatrix:
        token_rows = np.repeat(np.arange(len(tokens.counts)), tokens.counts)
        flat_indices = []
        for form in _expand_terms(tokens.vocabulary):
            term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[tokens.codes]
            flat_indices.append(
                token_rows[term_ids >= 0] * len(terms) + term_ids[term_ids >= 0]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        starts, counts = find_runs(flat_indices)
        rows, columns = np.divmod(flat_indices[starts], max(len(terms), 1))
        return cls(
            rows, columns, 1 + np.log(counts), _build_dense_features(tokens.counts)
        )

    def followed_by(self, probabilities: np.ndarray) -> _FeatureMatrix:
        return replace(self, dense=np.column_stack([self.dense, probabilities]))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight vector that lists term weights first, then dense column weights."""
        sparse = np.bincount(
            self.rows, self.values * weights[self.terms], len(self.dense)
        )
        return sparse + self.dense @ weights[-self.dense.shape[1] :]

    def transposed_times(self, row_values: np.ndarray, num_terms: int) -> np.ndarray:
        sparse = np.bincount(self.terms, self.values * row_values[self.rows], num_terms)
        return np.concatenate([sparse, row_values @ self.dense])

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((_PRIOR_LOG_ODDS + self.times(weights)) / 2)


def _build_dense_features(word_counts: np.ndarray) -> np.ndarray:
    """Build the intercept and a length feature, since longer texts match more terms by chance."""
    return np.column_stack([np.ones(len(word_counts)), np.log1p(word_counts) / 8])


def _fit_logistic_regression(
    features: _FeatureMatrix, labels: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Fit elastic-net logistic regression by accelerated proximal gradient, ignoring NaN labels.

    Terms with less ``evidence`` get a stronger L1 penalty, and terms with none get zero weight.
    Term weights are non-negative, so harmless words cannot offset abusive ones.
    """
    is_labelled = ~np.isnan(labels)
    num_terms = len(evidence)
    is_active = np.concatenate([evidence > 0, np.ones(features.dense.shape[1], bool)])
    step_sizes = is_active / (
        features.transposed_times(features.times(is_active) * is_labelled, num_terms)
        / 4
        + _RIDGE
    )
    shrinkage = (
        step_sizes[:num_terms] * _LASSO / np.maximum(evidence, _MIN_EVIDENCE) ** 2
    )
    weights = lookahead = np.zeros(len(is_active))
    for step in range(_STEPS):
        errors = np.where(is_labelled, features.probabilities(lookahead) - labels, 0)
        updated = lookahead - step_sizes * (
            features.transposed_times(errors, num_terms) + _RIDGE * lookahead
        )
        updated[:num_terms] = np.maximum(updated[:num_terms] - shrinkage, 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category over shared ``terms``. Whole-word terms end with a space."""

    categories: tuple[str, ...]
    terms: pa.Array
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category. Texts with no tokens score 0."""
        tokens = _tokenize(texts)
        features = _FeatureMatrix.of(tokens, self.terms)
        predictions = []
        for weights in self.weights:
            predictions.append(features.probabilities(weights) * (tokens.counts > 0))
            features = features.followed_by(predictions[-1])
        return pa.StructArray.from_arrays(predictions, self.categories)

    def column(self, text: Column | str) -> Column:
        """Apply :meth:`predict` as an Arrow UDF and return a struct column."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.predict, batches)

        ddl = ", ".join(f"`{name}` double" for name in self.categories)
        return arrow_udf(predict, ddl)(sanitize_utf8(text))


def _extract_terms_and_minhash(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Extract each text's terms and a MinHash (``family``) that near-duplicates tend to share."""
    tokens = _tokenize(batch["text"])
    terms = pa.concat_arrays(_expand_terms(tokens.vocabulary)).drop_null().unique()
    features = _FeatureMatrix.of(tokens, terms)
    minhashes = batch["family"].to_numpy().copy()
    positions, rows = tokens.windows(5)
    np.minimum.at(
        minhashes, rows, sliding_reduce(tokens.hashes(), 5, hash_pair)[positions]
    )
    cells = pa.StructArray.from_arrays(
        [terms.take(features.terms), features.values], _CELL_COLUMNS
    )
    cells_per_doc = lists(cells, np.bincount(features.rows, minlength=len(batch)))
    new_columns = {"family": minhashes, "words": tokens.counts, "cells": cells_per_doc}
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "labels": batch["labels"], **new_columns}
    )


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    folds: int,
) -> DataFrame:
    label_vector = array(
        *(F.max(col(name).cast("boolean").cast("double")) for name in categories)
    )
    labelled = labels.groupBy("doc_id").agg(label_vector.alias("labels"))
    eligible = labelled.filter(exists("labels", isnotnull)).join(
        docs, "doc_id", "left_semi"
    )
    sample = materialize(eligible.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))
    texts = deduplicate_by_doc_id(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )
    texts = texts.withColumn("text", sanitize_utf8("text"))
    featurized = map_batches(
        texts.selectExpr(
            "bigint(doc_id)", "text", "labels", "xxhash64(text) AS family"
        ),
        _extract_terms_and_minhash,
        "doc_id bigint, labels array<double>, family bigint, words bigint,"
        " cells array<struct<term: string, value: double>>",
    )
    # Near-duplicates would inflate the evidence for their rare words and leak across folds.
    deduplicated = first_per_key(featurized, ["family", "labels"], ["doc_id"])
    return deduplicated.withColumn("fold", pmod(xxhash64("family"), lit(folds)))


def _select_terms(examples: DataFrame, folds: int, limit: int) -> DataFrame:
    """Select the top terms per ``category``, excluding fold ``held_out`` (-1 uses all folds).

    Occurrences are weighted by the model's feature value, so abusive terms repeated within a few
    texts outrank words that those texts share by chance.
    """

    def aggregate_counts(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.select("*", posexplode("labels").alias("category", "label"))
            .withColumn("held_out", explode(sequence(lit(-1), lit(folds - 1))))
            .filter("label IS NOT NULL AND fold != held_out")
            .groupBy(*keys, "category", "held_out")
            .agg(
                F.sum("value").alias("total"),
                expr("sum(value * label) AS positive"),
                expr("sum(texts * label) AS positive_texts"),
            )
        )

    def log_likelihood_ratio(count: Column, expected_rate: Column) -> Column:
        return when(
            count > 0, count * log(count / (col("total") * expected_rate))
        ).otherwise(0)

    doc_count = F.count("*").alias("texts")
    label_counts = aggregate_counts(
        examples.groupBy("fold", "labels").agg(doc_count, F.count("*").alias("value"))
    )
    priors = label_counts.selectExpr(
        "category", "held_out", "positive / total AS prior"
    )
    cells = examples.select("fold", "labels", inline("cells"))
    # Multiples of 1/1024 sum exactly in any order, which keeps term selection deterministic.
    quantized_sum = F.sum(floor(col("value") * 1024) / 1024).alias("value")
    # Most terms occur in only one document, which is too little to learn from.
    frequent_terms = (
        cells.groupBy("term", "fold", "labels")
        .agg(doc_count, quantized_sum)
        .groupBy("term")
        .agg(
            F.sum("texts").alias("holders"),
            expr("collect_list((fold, labels, texts, value)) AS cells"),
        )
        .filter("holders > 1")
        .select("term", inline("cells"))
    )
    positive = col("positive")
    total = col("total")
    prior = col("prior")
    scored = (
        aggregate_counts(frequent_terms, "term")
        .filter("positive_texts > 1")
        .join(broadcast(priors), ["category", "held_out"])
        .filter(positive * (1 - prior) > _MIN_ODDS_RATIO * (total - positive) * prior)
        .withColumn(
            "evidence",
            log_likelihood_ratio(positive, prior)
            + log_likelihood_ratio(total - positive, 1 - prior),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    top_terms = top_k(
        scored, ["category", "held_out"], [desc("evidence"), "term"], limit
    )
    return top_terms.select("category", "held_out", "term", "evidence")


def _vectorize_examples(examples: DataFrame, terms: pa.Array) -> DataFrame:
    """Encode each example as a sparse vector: indices into ``terms`` and their ``values``."""
    passthrough_cols = ["doc_id", "labels", "words", "fold"]

    def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_terms, values = batch["cells"].flatten().flatten()
        term_ids = pc.index_in(batch_terms, terms)
        row_indices = pc.list_parent_indices(batch["cells"]).filter(term_ids.is_valid())
        counts = np.bincount(row_indices, minlength=len(batch))
        indexed = batch.select(passthrough_cols).append_column(
            "terms", lists(term_ids.drop_null(), counts)
        )
        return indexed.append_column(
            "values", lists(values.filter(term_ids.is_valid()), counts)
        )

    ddl = f"{examples.select(*passthrough_cols).schema.toDDL()}, terms array<int>, values array<double>"
    return map_batches(examples, vectorize_batch, ddl)


@scratch_scope()
def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = 12_000,
    max_terms: int = 1024,
    folds: int = 3,
) -> ClassifierChain:
    """Fit a chain over ``categories``, which are 0/1 or boolean columns of ``labels``, in order.

    Trains on the full text of at most ``max_labelled`` documents, sampled by a hash of the id,
    with at most ``max_terms`` terms per model. A null label is treated as missing, duplicate labels
    are positive if any is, and labels with no matching document are ignored. With no labels, no
    text is assigned to a category. Ids are handled as in :func:`deduplicate_by_doc_id`.
    """
    examples = materialize(
        _build_training_examples(docs, labels, categories, max_labelled, folds)
    )
    selected_terms = _select_terms(examples, folds, max_terms).toArrow()
    terms = selected_terms["term"].unique().sort()
    vectors = _vectorize_examples(examples, terms).toArrow().sort_by("doc_id")
    features = _FeatureMatrix(
        pc.list_parent_indices(vectors["terms"]).to_numpy(),
        pc.list_flatten(vectors["terms"]).to_numpy(),
        pc.list_flatten(vectors["values"]).to_numpy(),
        _build_dense_features(vectors["words"].to_numpy()),
    )
    targets = pc.list_flatten(vectors["labels"]).to_numpy().reshape(-1, len(categories))
    fold_ids = vectors["fold"].to_numpy()
    chain_weights = []

    def fit(category: int, held_out: int) -> np.ndarray:
        model_terms = selected_terms.filter(pc.field("category") == category)
        model_terms = model_terms.filter(pc.field("held_out") == held_out)
        evidence = (
            model_terms["evidence"]
            .take(pc.index_in(terms, model_terms["term"]))
            .fill_null(0)
            .to_numpy()
        )
        return _fit_logistic_regression(
            features,
            np.where(fold_ids == held_out, np.nan, targets[:, category]),
            evidence,
        )

    for category in range(len(categories)):
        if category:
            fold_predictions = [
                features.probabilities(fit(category - 1, fold)) for fold in range(folds)
            ]
            features = features.followed_by(np.choose(fold_ids, fold_predictions))
        chain_weights.append(fit(category, -1))
    return ClassifierChain(tuple(categories), terms, tuple(chain_weights))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.25
) -> DataFrame:
    """Add ``p_<category>`` scores and ``kept``, true if the last score is at most ``threshold``.

    The default threshold assumes a false negative costs three times as much as a false positive.
    Every row is scored on its full text, regardless of its id and without a shuffle. Null or blank
    texts are kept, and empty input gives empty output. Other columns pass through unless their
    names collide with the new ones.
    """

    def build_columns(scores: Column) -> dict[str, Column]:
        score_cols = {f"p_{name}": scores[name] for name in chain.categories}
        return {**score_cols, "kept": scores[chain.categories[-1]] <= threshold}

    configure_workers(docs.sparkSession)
    return with_derived_columns(docs, chain.column("text"), build_columns)


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.25
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` marks as ``kept``, without adding columns."""
    configure_workers(docs.sparkSession)
    return docs.filter(chain.column("text")[chain.categories[-1]] <= threshold)
