"""Models for film recommendation, customer segmentation and film classification."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from reelmill.functions.times import timestamp_ntz_literal
from reelmill.operators.graph import symmetrize_edges
from reelmill.operators.joins import union_all
from reelmill.operators.learning import classify_naive_bayes
from reelmill.operators.ranking import top_k
from reelmill.operators.sizing import broadcast_or_materialize
from reelmill.operators.unseen import (
    fetch_prefixes,
    top_k_unseen,
    popularity_sort_key,
    rank_lists,
    search_depth,
)
from reelmill.plans import facts
from reelmill.plans.networks import rental_sequence
from reelmill.plans.predictions import TRAINING_CUTOFF
from reelmill.scratch import materialize
from reelmill.sources.landed import TableCatalog

_CUSTOMER_FILM_KEY = ["customer_id", "film_id"]
# Weight of a transition from a previously rented film, relative to global popularity.
_PERSONAL_WEIGHT = 0.25


def _film_transition_probabilities(sequence: DataFrame) -> DataFrame:
    """Estimate the probability of renting ``film_id`` immediately before or after ``own_film``.

    Each customer counts once per pair, and each pair's count is discounted by one to reduce noise.
    """
    edges = sequence.filter("previous_film != film_id").toDF(
        "customer_id", "src", "dst"
    )
    pair_counts = materialize(
        symmetrize_edges(edges).distinct().groupBy("src", "dst").count()
    )
    totals = broadcast_or_materialize(
        pair_counts.groupBy("src").agg(F.sum("count").alias("total"))
    )
    return (
        pair_counts.filter("count > 1")
        .join(totals, "src")
        .selectExpr(
            "src AS own_film", "dst AS film_id", "(count - 1) / (total + 10) AS chance"
        )
    )


class SequenceRecommender:
    """Item-to-item recommender trained on customers' rental sequences."""

    def __init__(self, tables: TableCatalog, cutoff: dt.date, k: int):
        self.k = k
        train_rentals = tables["rental"].filter(
            col("rental_date") < timestamp_ntz_literal(cutoff)
        )
        self.sequence = rental_sequence(tables.replacing(rental=train_rentals))
        self.seen = materialize(self.sequence.select(*_CUSTOMER_FILM_KEY).distinct())
        popularity = (count("*") / max(self.seen.count(), 1)).alias("popularity")
        film_popularity = self.seen.groupBy("film_id").agg(popularity)
        self.chart = rank_lists(
            film_popularity, [], popularity_sort_key("popularity", "film_id")
        )
        self.customers = materialize(
            self.seen.join(self.chart, "film_id")
            .groupBy("customer_id")
            .agg(count("*").alias("films"), search_depth(k))
        )

    def popular(self) -> DataFrame:
        """Return the ``k`` most popular unseen films for each customer."""
        return top_k_unseen(self.customers, self.chart, self.seen, [], self.k).select(
            *_CUSTOMER_FILM_KEY
        )

    def personal(self) -> DataFrame:
        """Return the ``k`` highest-scoring unseen films for each customer.

        A film's score is its share of all customer-film pairs plus its highest weighted transition
        probability from a film the customer has rented. Only the top ``k`` unseen films by
        popularity, and in each film's ranked transitions, can qualify. This gives the exact top
        ``k`` of the catalog without joining every viewer of a popular film to all its transitions.
        """
        popularity = self.chart.select("film_id", col("popularity").alias("score"))
        transitions = (
            _film_transition_probabilities(self.sequence)
            .join(popularity, "film_id")
            .withColumn("score", col("score") + _PERSONAL_WEIGHT * col("chance"))
        )
        ranked_lists = rank_lists(
            transitions, ["own_film"], popularity_sort_key("score", "film_id")
        )
        list_lengths = broadcast_or_materialize(
            ranked_lists.groupBy("own_film").agg(F.max("list_rank").alias("links"))
        )
        prefix_requests = materialize(
            self.seen.withColumnRenamed("film_id", "own_film")
            .join(list_lengths, "own_film")
            .join(self.customers, "customer_id")
            .selectExpr(
                "customer_id", "own_film", f"least(links, films + {self.k}) AS depth"
            )
        )
        candidates = (
            fetch_prefixes(prefix_requests, ranked_lists, ["own_film"])
            .select(*_CUSTOMER_FILM_KEY, "score")
            .unionByName(self.popular().join(popularity, "film_id"))
            .groupBy(*_CUSTOMER_FILM_KEY)
            .agg(F.max("score").alias("score"))
            .join(self.seen, _CUSTOMER_FILM_KEY, "anti")
        )
        ranked = top_k(
            candidates, ["customer_id"], [desc("score"), "film_id"], self.k, "reco_rank"
        )
        return ranked.select("customer_id", "reco_rank", "film_id", "score")


def learned_film_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend ``k`` unseen films to each customer, training on rentals before ``cutoff``."""
    return SequenceRecommender(
        TableCatalog.in_folder(spark, data_dir), cutoff, k
    ).personal()


def learned_versus_popular(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF, k: int = 10
) -> DataFrame:
    """Evaluate the recommender against a popularity baseline on rentals from ``cutoff`` onward.

    ``hits`` counts the customers who later rented a film recommended to them, and
    ``distinct_films`` measures each method's catalog coverage.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    recommender = SequenceRecommender(tables, cutoff, k)
    methods = {"learned": recommender.personal(), "popular": recommender.popular()}
    test_rentals = tables["rental"].filter(
        col("rental_date") >= timestamp_ntz_literal(cutoff)
    )
    test_pairs = facts.customer_film_pairs(tables.replacing(rental=test_rentals))
    recommendations = (
        df.select(*_CUSTOMER_FILM_KEY, lit(name).alias("method"))
        for name, df in methods.items()
    )
    return (
        union_all(recommendations)
        .join(
            test_pairs.withColumn("renter", col("customer_id")),
            _CUSTOMER_FILM_KEY,
            "left",
        )
        .groupBy("method")
        .agg(
            count_distinct("customer_id").alias("customers"),
            count_distinct("renter").alias("hits"),
            count_distinct("film_id").alias("distinct_films"),
        )
    )


def customer_taste_segments(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Cluster customers with k-means on each category's share of their rentals."""
    counts = materialize(
        facts.category_counts(TableCatalog.in_folder(spark, data_dir))
        .drop("latest_rental_date")
        .dropna()
    )
    # There are few categories, so it is safe to collect them and use one feature per category.
    categories = sorted(
        row.category_name for row in counts.select("category_name").distinct().collect()
    )
    total = F.sum("rental_count")
    shares = (
        F.sum(when(col("category_name") == name, col("rental_count")).otherwise(0))
        / total
        for name in categories
    )
    profiles = materialize(
        counts.groupBy("customer_id").agg(
            total.alias("fact_count"),
            array(*shares).cast("array<double>").alias("taste"),
        )
    ).withColumn("features", array_to_vector("taste"))
    if categories:
        kmeans = KMeans(
            k=segments, seed=0, maxIter=50, tol=1e-3, predictionCol="segment"
        )
        profiles = kmeans.fit(profiles).transform(profiles)
    else:
        profiles = profiles.withColumn("segment", lit(0))

    centroid = array(*(avg(col("taste")[i]) for i in range(len(categories)))).cast(
        "array<double>"
    )
    centroids = profiles.groupBy("segment").agg(centroid.alias("mean"))
    # Safe to broadcast: there is only one row per segment.
    return profiles.join(broadcast(centroids), "segment").selectExpr(
        "customer_id",
        "fact_count",
        "segment",
        "aggregate(zip_with(taste, mean, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
        " AS squared_distance",
    )


def film_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every film from the words in its title and description.

    Labelled films with an ID divisible by five form the ``test`` split, and naive Bayes is trained
    on the rest. Films without a category, which cannot otherwise be recommended, are ``unlabelled``.
    """
    tables = TableCatalog.in_folder(spark, data_dir)
    films = tables["film"].withColumnRenamed("film_id", "id")
    labels = materialize(
        facts.film_categories(tables).toDF("id", "label").join(films, "id", "semi")
    )
    is_test = col("id") % 5 == 0
    text = lower(upper(concat_ws(" ", "title", "description")))
    tokens = array_distinct(regexp_extract_all(text, lit(r"([\p{L}\p{M}\p{N}]+)")))
    predictions = classify_naive_bayes(
        films.select("id", explode_outer(tokens).alias("word")), labels.filter(~is_test)
    )
    splits = labels.select(
        "id", when(is_test, "test").otherwise("train").alias("split")
    )
    return predictions.join(splits.distinct(), "id", "left").selectExpr(
        "id AS film_id",
        "coalesce(split, 'unlabelled') AS split",
        "label AS predicted_category",
        "confidence",
    )
