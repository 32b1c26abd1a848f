"""Data quality checks for the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from reelmill.functions.times import epoch_micros
from reelmill.functions.values import row_key_sql
from reelmill.operators.joins import literal_table, union_all
from reelmill.schema import MONEY, SPECS, TEXT, TIME, Field, TableSpec
from reelmill.sources.landed import TableCatalog

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("rental", "inventory_id", "inventory"),
    ("inventory", "film_id", "film"),
    ("film_actor", "film_id", "film"),
    ("film_actor", "actor_id", "actor"),
    ("film_category", "film_id", "film"),
    ("film_category", "category_id", "category"),
)


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count a table's invalid rows per key and violated constraint."""
    counts_by_key = df.groupBy(*spec.key).agg(
        count("*").alias("n"),
        *(
            expr(f"count_if(char_length({field.name}) > {field.max_length})").alias(
                field.name
            )
            for field in spec.limited_fields
        ),
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in spec.key)
    rules = [
        f"'repeated_key', '', if({key_not_null} AND n > 1, n, 0)",
        *(f"'null_key', '{column}', if({column} IS NULL, n, 0)" for column in spec.key),
        *(f"'too_long', '{field.name}', {field.name}" for field in spec.limited_fields),
    ]
    return (
        counts_by_key.selectExpr(
            *spec.key,
            f"stack({len(rules)}, {', '.join(rules)}) AS (violation, column_name, row_count)",
        )
        .filter("row_count > 0")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "violation",
            "column_name",
            f"{row_key_sql(spec)} AS row_key",
            "row_count",
        )
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report database constraint violations: null keys, duplicate keys and overlong strings."""
    tables = TableCatalog.in_folder(spark, data_dir)
    return union_all(count_violations(tables[spec.name], spec) for spec in SPECS)


def row_counts(tables: TableCatalog, specs: Sequence[TableSpec] = SPECS) -> DataFrame:
    """Return each table's row count, distinct non-null key count and latest update time."""
    return union_all(
        tables[spec.name].select(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(*spec.key).alias("distinct_keys"),
            F.max("last_update").alias("latest_update"),
        )
        for spec in specs
    )


def landed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and freshness of each landed table."""
    return row_counts(TableCatalog.in_folder(spark, data_dir))


def _unpivot_columns(df: DataFrame, spec: TableSpec, first_column_no: int) -> DataFrame:
    """Unpivot to one row per cell.

    Non-text values are encoded losslessly as integers, so all columns share one shuffle.
    """

    def encode_cell(column_no: int, field: Field) -> Column:
        text, number = lit(None).cast(TEXT), lit(None)
        if field.type == TEXT:
            text = col(field.name)
        elif field.type == TIME:
            number = epoch_micros(field.name)
        else:
            number = col(field.name) * (100 if field.type == MONEY else 1)
        return struct(
            lit(column_no).alias("column_no"),
            text.alias("text"),
            number.cast("bigint").alias("number"),
        )

    cells = (
        encode_cell(*indexed_field)
        for indexed_field in enumerate(spec.fields, first_column_no)
    )
    return df.select(inline(array(*cells)))


def landed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column: null count, distinct count, top value frequency and max text length."""
    tables = TableCatalog.in_folder(spark, data_dir)
    columns = [(spec.name, column) for spec in SPECS for column in spec.columns]
    cells = union_all(
        _unpivot_columns(
            tables[spec.name], spec, columns.index((spec.name, spec.columns[0]))
        )
        for spec in SPECS
    )
    is_null = col("text").isNull() & col("number").isNull()
    profiles = (
        cells.groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.max(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_values"),
            F.max(when(~is_null, col("count"))).alias("top_value_rows"),
            F.max(char_length("text")).cast("bigint").alias("max_length"),
        )
    )
    column_lookup = literal_table(
        spark,
        ["column_no", "table_name", "column_name"],
        [(n, *c) for n, c in enumerate(columns)],
    )
    count_columns = ["null_count", "distinct_values", "top_value_rows"]
    return (
        column_lookup.join(profiles, "column_no", "left")
        .fillna(0, count_columns)
        .drop("column_no")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned and null foreign keys, which cause rows to be dropped from the analysis."""
    tables = TableCatalog.in_folder(spark, data_dir)

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        # Unlike a join, union + groupBy partially aggregates hot keys before the shuffle.
        child_keys = tables[child].select(
            col(column).alias("missing_id"), lit(False).alias("is_key")
        )
        parent_keys = tables[parent].select(
            col(column).alias("missing_id"), lit(True).alias("is_key")
        )
        return (
            child_keys.unionByName(parent_keys)
            .groupBy("missing_id")
            .agg(count("*").alias("row_count"), bool_or("is_key").alias("known"))
            .filter("NOT known")
            .selectExpr(
                f"'{child}' AS table_name",
                f"'{column}' AS column_name",
                "missing_id",
                "row_count",
            )
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)
