"""DuckDB SQL fragments that specify how messages and CSV records are decoded into typed rows."""

from reelmill.schema import ID, INT, MONEY, SPECS, TEXT, Field, TableSpec


def _cast_sql(text: str, field: Field) -> str:
    if field.type == TEXT:
        return text
    if field.type in (ID, INT):
        is_valid = f"regexp_full_match({text}, '-?[0-9]+')"
        target_type = field.type
    elif field.type == MONEY:
        is_valid = rf"regexp_full_match({text}, '-?[0-9]{{1,8}}(\.[0-9][0-9]?)?')"
        target_type = field.type
    else:
        round_trip = f"strftime(try_cast({text} AS timestamp), '%Y-%m-%d %H:%M:%S')"
        is_valid = f"{round_trip} = {text} AND {text} >= '0001'"
        target_type = "timestamp"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS {target_type}) END"


def _validation_sql(
    spec: TableSpec, source: str, field_template: str, parse_error_sql: str
) -> str:
    """Build a query adding typed columns, ``row_key``, ``reason`` and ``column_name``."""
    raw_exprs = {
        name: f"nullif({field_template.format(name)}, '')" for name in spec.columns
    }
    typed_cols = ", ".join(
        f"{_cast_sql(raw_exprs[field.name], field)} AS {field.name}"
        for field in spec.fields
    )
    bad_value_cases = " ".join(
        f"WHEN {c} IS NULL AND {raw_exprs[c]} IS NOT NULL THEN '{c}'"
        for c in spec.columns
    )
    missing_key_cases = " ".join(
        f"WHEN {column} IS NULL THEN '{column}'" for column in spec.key
    )
    return f"""
    SELECT *, concat_ws(':', {", ".join(spec.key)}) AS row_key,
           CASE {bad_value_cases} END AS misfit, CASE {missing_key_cases} END AS unkeyed,
           coalesce({parse_error_sql}, if(misfit IS NULL, NULL, 'bad_value'),
                    if(unkeyed IS NULL, NULL, 'missing_key')) AS reason,
           if({parse_error_sql} IS NULL, coalesce(misfit, unkeyed), NULL) AS column_name
    FROM (SELECT *, {typed_cols} FROM {source})"""


def for_each_table(template: str, separator: str = "\nUNION ALL BY NAME\n") -> str:
    """Render SQL for each of the seven tables, filling ``{table}``, ``{key}`` and ``{columns}``."""
    return separator.join(
        template.format(
            table=spec.name, key=", ".join(spec.key), columns=", ".join(spec.columns)
        )
        for spec in SPECS
    )


TABLE_NAMES = for_each_table("'{table}'", ", ")

_DECODED_TOPICS = ",\n".join(
    f"decoded_{spec.name} AS ("
    + _validation_sql(
        spec, f"objects WHERE topic = '{spec.name}'", "(body ->> '$.{}')", "unreadable"
    )
    + ")"
    for spec in SPECS
)


def build_decode_ctes(messages: str) -> str:
    """Build CTEs ``decoded`` (all messages of the seven topics) and ``sent_<table>`` (valid ones)."""
    return f"""
objects AS MATERIALIZED (
    SELECT *, try(decode(payload)) AS text,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'malformed' END AS unreadable
    FROM {messages}),
{_DECODED_TOPICS},
{for_each_table("sent_{table} AS (FROM decoded_{table} WHERE reason IS NULL)", ", ")},
decoded AS ({for_each_table("FROM decoded_{table}")}),
sent AS (FROM decoded WHERE reason IS NULL)"""


MESSAGES_CTES = build_decode_ctes("topic_messages")

_TYPED_FILES = ",\n".join(
    f"exported_{spec.name} AS ("
    + _validation_sql(
        spec,
        f"data_records WHERE table_name = '{spec.name}'",
        "fields[list_position(header, '{}')]",
        "NULL",
    )
    + ")"
    for spec in SPECS
)

# Defines `headers`, `data_records` and `exported_<table>` (typed columns and validation results).
RECORDS_CTES = rf"""
split_records AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM csv_records),
headers AS (
    SELECT export_id, table_name, min(record_no) AS header_no, arg_min(fields, record_no) AS header
    FROM split_records GROUP BY ALL),
body_records AS (
    FROM split_records JOIN headers USING (export_id, table_name) WHERE record_no > header_no),
data_records AS (FROM body_records WHERE record_text != ''),
{_TYPED_FILES}"""
