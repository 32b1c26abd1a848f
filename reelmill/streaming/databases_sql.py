"""DuckDB reference SQL for the database contents after the log is fully consumed."""

from reelmill.operators.decode_sql import MESSAGES_CTES, TABLE_NAMES

INGEST_TO_RELATIONAL_TABLES = f"""
WITH {MESSAGES_CTES},
judged AS (
    SELECT topic, row_key, CASE
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN greatest(len(description), len(fulltext)) > 1000
          OR greatest(len(first_name), len(last_name), len(name), len(title), len(rating),
                      len(special_features)) > 100 THEN 'too_long'
        ELSE 'acceptable' END AS outcome
    FROM decoded)
SELECT topic AS table_name, count(DISTINCT row_key) FILTER (outcome = 'acceptable') AS inserted,
       count(*) FILTER (outcome = 'acceptable') - inserted AS repeated,
       count(*) FILTER (outcome = 'too_long') AS too_long,
       count(*) FILTER (outcome = 'invalid') AS invalid
FROM (SELECT unnest([{TABLE_NAMES}]) AS topic) LEFT JOIN judged USING (topic) GROUP BY topic"""

WIDE_COLUMN_ROWS_WITHOUT_UUID = f"""
WITH {MESSAGES_CTES}
SELECT topic || '_ks.' || topic || '_table' AS target_table, partition_no, msg_offset, row_key,
       last_update
FROM sent"""
