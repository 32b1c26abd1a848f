"""Decode messages into typed rows and encode them back, in both batch and streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct, to_json, when

from reelmill.functions import json_text
from reelmill.functions.values import case_sql, from_text_sql, row_key_sql, to_text_sql
from reelmill.schema import MONEY, SPECS, TEXT, Field, TableSpec

_DECIMAL_CAPABLE_TYPES = (MONEY, TEXT)


def cast_and_validate(
    df: DataFrame,
    specs: Sequence[TableSpec],
    table_col: str,
    parse_error_sql: str = "NULL",
) -> DataFrame:
    """Replace the string map ``members`` with typed columns and a validation result.

    The column ``table_col`` identifies which of ``specs`` applies to each row, so multiple tables
    are cast in one pass. The result has the columns of all these tables, null where a row's table
    lacks them, plus:

    - ``row_key``: the row's key as a single string.
    - ``reason``: null for a valid row. Otherwise the SQL expression ``parse_error_sql`` if it is
      not null, then ``bad_value`` for text that cannot be cast, then ``missing_key``.
    - ``column_name``: the first invalid column, for the last two reasons.
    """
    fields = list(dict.fromkeys(field for spec in specs for field in spec.fields))
    passthrough_cols = [column for column in df.columns if column != "members"]

    def extract_sql(field: Field) -> str:
        table_names = ", ".join(
            f"'{spec.name}'" for spec in specs if field in spec.fields
        )
        return f"if({table_col} IN ({table_names}), members['{field.name}'], NULL) AS _{field.name}"

    def cast_sql(field: Field) -> str:
        return f"{from_text_sql(f'_{field.name}', field)} AS {field.name}"

    def bad_value_sql(spec: TableSpec) -> str:
        non_text_cols = (field.name for field in spec.fields if field.type != TEXT)
        return case_sql(
            (f"{name} IS NULL AND _{name} != ''", f"'{name}'") for name in non_text_cols
        )

    def missing_key_sql(spec: TableSpec) -> str:
        return case_sql((f"{name} IS NULL", f"'{name}'") for name in spec.key)

    def per_table_sql(build_sql: Callable[[TableSpec], str]) -> str:
        return case_sql(
            (f"{table_col} = '{spec.name}'", build_sql(spec)) for spec in specs
        )

    raw_df = df.selectExpr(
        *passthrough_cols,
        f"string({parse_error_sql}) AS _unreadable",
        *map(extract_sql, fields),
    )
    if decimal_cols := [
        f"_{field.name}" for field in fields if field.type in _DECIMAL_CAPABLE_TYPES
    ]:
        raw_df = _split_codegen_method(raw_df).withColumns(
            {c: json_text.restore_decimals(c) for c in decimal_cols}
        )
    typed_df = _split_codegen_method(raw_df).selectExpr("*", *map(cast_sql, fields))
    validated_df = _split_codegen_method(typed_df).selectExpr(
        "*",
        f"{per_table_sql(bad_value_sql)} AS _misfit",
        f"{per_table_sql(missing_key_sql)} AS _unkeyed",
    )
    # The single-row generator blocks predicate pushdown. Catalyst would otherwise push later
    # filters below the parsing and reparse the text for every column they reference.
    return validated_df.selectExpr(
        *passthrough_cols,
        f"""inline(array(struct(
            {", ".join(field.name for field in fields)},
            {per_table_sql(row_key_sql)} AS row_key,
            CASE WHEN _unreadable IS NOT NULL THEN _unreadable
                 WHEN _misfit IS NOT NULL THEN 'bad_value'
                 WHEN _unkeyed IS NOT NULL THEN 'missing_key' END AS reason,
            if(_unreadable IS NULL, coalesce(_misfit, _unkeyed), NULL) AS column_name)))""",
    )


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Insert a no-op that makes Spark generate the next step as a separate Java method.

    Casting all seven tables in one method exceeds the JVM's 8,000-byte JIT compilation limit and
    halves decoding throughput.
    """
    return df.withColumn("_unreadable", explode(array("_unreadable")))


def decode(messages: DataFrame, specs: Sequence[TableSpec] = SPECS) -> DataFrame:
    """Decode each ``payload`` using the schema of its ``topic``. Invalid payloads never raise.

    Every message keeps its row and gains the columns described in :func:`cast_and_validate`.
    Unparseable messages get the reason ``unknown_topic``, ``empty`` or ``malformed``.
    """
    topics = ", ".join(f"'{spec.name}'" for spec in specs)
    parse_error_sql = f"""
        CASE WHEN topic NOT IN ({topics}) THEN 'unknown_topic'
             WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
             WHEN members IS NULL THEN 'malformed' END"""
    # Only money and text fields can hold decimals, so the high-volume topics skip that scan.
    decimal_topics = [
        spec.name
        for spec in specs
        if any(f.type in _DECIMAL_CAPABLE_TYPES for f in spec.fields)
    ]
    text = json_text.decode_utf8(col("payload"))
    field_map = json_text.members(
        when(
            col("topic").isin(decimal_topics), json_text.protect_decimals(text)
        ).otherwise(text)
    )
    return cast_and_validate(
        messages.withColumn("members", field_map), specs, "topic", parse_error_sql
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the error columns."""
    return decoded.filter("reason IS NULL").drop("reason", "column_name")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return decoded.filter("reason IS NOT NULL")


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out valid payloads to shrink a stored batch. Only quarantined rows need raw bytes."""
    return decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def encode(spec: TableSpec, extra: Mapping[str, Column] | None = None) -> Column:
    """Serialize a typed row as a JSON object of strings, followed by the ``extra`` fields."""
    table_cols = [expr(to_text_sql(field)).alias(field.name) for field in spec.fields]
    return to_json(
        struct(
            *table_cols, *(value.alias(name) for name, value in (extra or {}).items())
        )
    )
