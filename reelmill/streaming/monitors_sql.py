"""DuckDB reference SQL for the monitoring metrics after the log is fully consumed."""

from reelmill.operators.decode_sql import MESSAGES_CTES

STREAM_KEY_COUNTS = f"""
WITH {MESSAGES_CTES}
SELECT topic, row_key, count(*) AS message_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM sent GROUP BY ALL"""

STREAM_TOPIC_THROUGHPUT = f"""
WITH {MESSAGES_CTES}
SELECT topic, date_trunc('hour', m.event_time) AS window_start, count(*) AS messages,
       count(*) - count(row_key) AS invalid_messages,
       coalesce(sum(octet_length(m.payload)), 0)::bigint AS payload_bytes
FROM topic_messages m LEFT JOIN sent USING (topic, partition_no, msg_offset) GROUP BY ALL"""

STREAM_LATE_MESSAGES = """
SELECT topic, partition_no, msg_offset, event_time,
       max(event_time) OVER (
           PARTITION BY topic, partition_no ORDER BY msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM topic_messages QUALIFY event_time + INTERVAL 15 SECOND < newest_seen"""
