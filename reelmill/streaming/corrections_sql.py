"""DuckDB reference SQL for the status of each quarantined message after all corrections."""

from reelmill.operators.decode_sql import MESSAGES_CTES, TABLE_NAMES, build_decode_ctes

REPLAY_QUARANTINED_MESSAGES = f"""
WITH quarantined AS (
    WITH {MESSAGES_CTES}
    SELECT topic, partition_no, msg_offset, payload, reason FROM decoded WHERE reason IS NOT NULL
    UNION ALL
    SELECT topic, partition_no, msg_offset, payload, 'unknown_topic' FROM topic_messages
    WHERE topic NOT IN ({TABLE_NAMES})),
corrected AS (
    SELECT topic AS sent_topic, partition_no, msg_offset, submitted_at, correction_id,
           coalesce(new_topic, topic) AS topic, coalesce(new_payload, payload) AS payload
    FROM message_corrections JOIN quarantined USING (topic, partition_no, msg_offset)),
tried AS (
    WITH {build_decode_ctes("corrected")}
    FROM decoded
    UNION ALL BY NAME
    SELECT *, 'unknown_topic' AS reason FROM corrected WHERE topic NOT IN ({TABLE_NAMES})),
decided AS (
    SELECT *, reason IS NULL AS landed FROM tried
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sent_topic, partition_no, msg_offset
        ORDER BY landed DESC, if(landed, submitted_at, NULL), if(landed, correction_id, NULL),
                 submitted_at DESC, correction_id DESC))
SELECT q.topic, q.partition_no, q.msg_offset,
       CASE landed WHEN true THEN 'resolved' WHEN false THEN 'rejected' ELSE 'waiting' END
           AS status,
       correction_id, if(landed IS NULL, q.reason, d.reason) AS reason,
       if(landed, 1, 0)::bigint AS landed_rows, if(landed, d.topic, NULL) AS table_name,
       if(landed, row_key, NULL) AS row_key, if(landed, last_update, NULL) AS last_update
FROM quarantined q LEFT JOIN decided d
    ON q.topic = d.sent_topic AND q.partition_no = d.partition_no AND q.msg_offset = d.msg_offset"""
