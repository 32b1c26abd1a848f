"""DuckDB reference queries for the data quality checks."""

from collections.abc import Iterator

from reelmill.plans.quality import FOREIGN_KEYS
from reelmill.schema import SPECS, TEXT, TableSpec


def _key_not_null_sql(spec: TableSpec) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in spec.key)


def _violation_queries(spec: TableSpec) -> Iterator[str]:
    rules = [("repeated_key", "", _key_not_null_sql(spec), 2)]
    rules += [("null_key", column, f"{column} IS NULL", 1) for column in spec.key]
    rules += [
        ("too_long", f.name, f"len({f.name}) > {f.max_length}", 1)
        for f in spec.limited_fields
    ]
    row_key = ", ':', ".join(spec.key)
    for violation, column, condition, min_rows in rules:
        yield f"""
        SELECT '{spec.name}' AS table_name, '{violation}' AS violation, '{column}' AS column_name,
               concat({row_key}) AS row_key, count(*) AS row_count
        FROM {spec.name} WHERE {condition} GROUP BY row_key HAVING count(*) >= {min_rows}"""


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    query for spec in SPECS for query in _violation_queries(spec)
)

LANDED_ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, count(*) AS row_count,
           count(DISTINCT ({", ".join(spec.key)})) FILTER ({_key_not_null_sql(spec)}) AS distinct_keys,
           max(last_update) AS latest_update
    FROM {spec.name}""" for spec in SPECS)

LANDED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name,
           coalesce(max(n) FILTER (v IS NULL), 0) AS null_count, count(v) AS distinct_values,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_rows,
           {"max(len(v))" if field.type == TEXT else "NULL"}::bigint AS max_length
    FROM (SELECT {field.name} AS v, count(*) AS n FROM {spec.name} GROUP BY v)"""
    for spec in SPECS
    for field in spec.fields
)

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
           count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({column}) GROUP BY missing_id"""
    for child, column, parent in FOREIGN_KEYS
)
