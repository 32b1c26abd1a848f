"""DuckDB SQL equivalents of the message log jobs."""

from reelmill.operators.decode_sql import MESSAGES_CTES, TABLE_NAMES, for_each_table
from reelmill.schema import FILM, SPECS, TEXT, TableSpec

DECODE_FILM_MESSAGES = f"""
WITH {MESSAGES_CTES} SELECT partition_no, msg_offset, {", ".join(FILM.columns)} FROM sent_film"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {MESSAGES_CTES}
SELECT topic, partition_no, msg_offset, reason, column_name, payload
FROM decoded WHERE reason IS NOT NULL
UNION ALL
SELECT topic, partition_no, msg_offset, 'unknown_topic', NULL, payload
FROM topic_messages WHERE topic NOT IN ({TABLE_NAMES})"""

COMPACT_TOPIC_LOG = f"""
WITH {MESSAGES_CTES}
SELECT topic, row_key, partition_no, msg_offset, event_time, text AS payload,
       count(*) OVER same_key - 1 AS superseded
FROM sent WINDOW same_key AS (PARTITION BY topic, row_key)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY event_time DESC, partition_no DESC, msg_offset DESC)"""

TOPIC_PARTITION_AUDIT = """
SELECT topic, partition_no, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       coalesce(max(gap), 0) AS largest_gap,
       coalesce(sum(octet_length(payload)), 0)::bigint AS payload_bytes
FROM (SELECT *, msg_offset - 1 - lag(msg_offset) OVER (
          PARTITION BY topic, partition_no ORDER BY msg_offset) AS gap
      FROM topic_messages)
GROUP BY topic, partition_no"""

_DECLARED_COLUMNS = for_each_table(
    "SELECT '{table}', unnest(split('{columns}', ', ')), true", " UNION ALL "
)

MESSAGE_SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTES},
considered AS (FROM objects WHERE body IS NOT NULL AND topic IN ({TABLE_NAMES})),
names AS (
    SELECT topic, member_name, bool_or(in_schema) AS in_schema
    FROM (SELECT topic, unnest(json_keys(body)) AS member_name, false AS in_schema FROM considered
          UNION ALL
          {_DECLARED_COLUMNS})
    GROUP BY ALL)
SELECT topic, member_name, in_schema, count(kind) AS present, count(body) - count(kind) AS absent,
       count(*) FILTER (kind = 'NULL' OR value = '') AS empty,
       count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS non_string
FROM (SELECT *, json_type(body, '/' || member_name) AS kind, body ->> ('/' || member_name) AS value
      FROM names LEFT JOIN considered USING (topic))
GROUP BY ALL"""


def _reconciliation_sql(spec: TableSpec) -> str:
    landed_exprs = (
        f"nullif(l.{f.name}, '')" if f.type == TEXT else f"l.{f.name}"
        for f in spec.fields
    )
    rows_equal = " AND ".join(
        f"m.{c} IS NOT DISTINCT FROM {v}" for c, v in zip(spec.columns, landed_exprs)
    )
    return f"""
    SELECT topic, row_key,
           CASE WHEN count(l.found) = 0 THEN 'new'
                WHEN bool_or({rows_equal}) THEN 'same'
                WHEN coalesce(max(m.last_update), '-infinity') < max(l.last_update) THEN 'stale'
                ELSE 'changed' END AS status,
           count(l.found) AS landed_rows
    FROM (FROM sent_{spec.name} QUALIFY 1 = row_number() OVER (
              PARTITION BY row_key ORDER BY
              last_update DESC NULLS LAST, event_time DESC, partition_no DESC, msg_offset DESC)) m
    LEFT JOIN (SELECT *, true AS found FROM {spec.name}) l USING ({", ".join(spec.key)})
    GROUP BY topic, row_key"""


RECONCILE_LOG_WITH_TABLES = (
    f"WITH {MESSAGES_CTES} {' UNION ALL '.join(map(_reconciliation_sql, SPECS))}"
)
