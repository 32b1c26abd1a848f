"""Mix sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006).

A source gives all its documents once for every whole time that it fits into its target. For the
remainder, each document draws an exponential key at the rate of its quality, and the lowest keys
are taken until their words fill it. Built-in functions only. Running sums are range-partitioned,
so neither a huge source nor a huge number of sources meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from reelmill.llm.corpus import (
    annotate_documents,
    corpus_pass,
    unique_column_name,
    deduplicate_by_doc_id,
)
from reelmill.llm.text import words
from reelmill.operators.ordered import count_before, sum_before, with_running_aggregates
from reelmill.scratch import materialize


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of ``cycle`` in turn to the sources, by code point and with null last."""
    sources = materialize(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    numbered = with_running_aggregates(
        sources, [], ["unnamed", "source"], number=count_before()
    )
    weight = lit(list(cycle))[(col("number") % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def _join_by_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    facts = facts.withColumnRenamed("source", "named")
    return rows.join(facts, expr("source <=> named"), "left").drop("named")


def _allocate_source_budgets(
    sized: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Share the budget by weight, and again among the others what a source cannot supply."""
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    supply = max_epochs * col("source_size")
    runs_out = supply / col("weight")
    sources = materialize(
        _join_by_source(sizes, weights).withColumn("runs_out", runs_out)
    )
    words_in_all, weight_in_all = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    ranked = with_running_aggregates(
        sources.filter("weight IS NOT NULL"),
        [],
        ["runs_out", "source"],
        supplied=sum_before(supply),
        spent=sum_before("weight"),
    )
    # Were just the sources before a row exhausted, each unit of weight would get this many words.
    # Any wrong guess gives too few, so the greatest is the true one.
    left = share * (words_in_all or 0) - col("supplied")
    level = ranked.agg(
        F.max(try_divide(left, lit(weight_in_all) - col("spent")))
    ).first()[0]
    target = least(supply, coalesce(col("weight") * lit(level), lit(0.0)))
    return sources.select("source", "source_size", target.alias("target"))


@corpus_pass
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each document make up ``share`` of the corpus's words.

    ``weights`` has a ``source`` and a ``weight``; a source without a positive one gives nothing,
    and none gives more than ``max_epochs`` times its size. ``quality`` defaults to the variety of
    a text's words, and documents whose quality is null or not positive are drawn last.

    Returns ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``, ``copies``
    and the words ``taken``. Documents are never cut, so a source misses its target by at most half
    of one. Null is a source like any other, and a null or blank text has no copies. Keys come from
    ``seed`` and the id, which also breaks ties, so reruns agree. Ids are read by
    :func:`unique_documents`, no rows give no rows, and other columns are ignored.
    """
    split = deduplicate_by_doc_id(docs).select(
        "doc_id", "source", words("text").alias("words"), lit(quality).alias("quality")
    )
    # Herdan's ratio of logarithms, which hardly depends on the length of a text.
    variety = try_divide(log1p(F.size(array_distinct("words"))), log1p(F.size("words")))
    rate = variety if quality is None else col("quality")
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) + 1) / (1 << 53)
    key = when(rate > 0, -log(uniform) / rate).otherwise(float("inf"))
    size = F.size("words").cast("bigint")
    sized = materialize(
        split.select("doc_id", "source", size.alias("size"), key.alias("key"))
    )

    drawn = with_running_aggregates(
        sized, ["source"], ["key", "doc_id"], before=sum_before("size")
    )
    epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - epochs * col("source_size")
    chosen = (col("before") + col("size") / 2 < remainder).cast("bigint")
    copies = when(col("size") > 0, epochs + chosen).otherwise(0)
    return _join_by_source(
        drawn, materialize(_allocate_source_budgets(sized, weights, share, max_epochs))
    ).select(
        *("doc_id", "size", "source_size", "target"),
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document, as it is, as many times as :func:`plan_mix` says."""
    name = unique_column_name(docs, "copies")
    counted = annotate_documents(
        deduplicate_by_doc_id(docs),
        plan.select("doc_id", "copies"),
        lambda planned: {name: planned.copies.cast("int")},
    )
    return counted.withColumn(name, explode(array_repeat(lit(0), name))).drop(name)
