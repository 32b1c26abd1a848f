"""DuckDB reference SQL for the landing tables after the log is fully consumed."""

from reelmill.operators.decode_sql import MESSAGES_CTES, TABLE_NAMES
from reelmill.schema import RENTAL

INGEST_ALL_TOPICS = f"""
WITH {MESSAGES_CTES}
SELECT topic, count(msg_offset) AS messages, messages - count(reason) AS landed_rows,
       count(reason) AS rejected_rows,
       count(DISTINCT row_key) FILTER (reason IS NULL) AS distinct_keys,
       max(last_update) FILTER (reason IS NULL) AS latest_update
FROM (SELECT unnest([{TABLE_NAMES}]) AS topic) LEFT JOIN decoded USING (topic) GROUP BY topic"""

INGEST_CURRENT_TABLES = f"""
SELECT topic AS table_name, distinct_keys AS row_count, distinct_keys, latest_update
FROM ({INGEST_ALL_TOPICS})"""

INGEST_RENTAL_TOPIC = (
    f"WITH {MESSAGES_CTES} SELECT {', '.join(RENTAL.columns)} FROM sent_rental"
)

DEMUX_CATALOG_TOPICS = f"""
WITH {MESSAGES_CTES}
SELECT topic, partition_no, msg_offset, actor_id, category_id, film_id, inventory_id, store_id,
       first_name, last_name, name, last_update
FROM sent WHERE topic NOT IN ('film', 'rental')"""
