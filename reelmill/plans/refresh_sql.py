"""DuckDB reference queries for the jobs that merge the topic log with the landed tables."""

from reelmill.operators.decode_sql import MESSAGES_CTES, for_each_table
from reelmill.plans.facts_sql import FACTS_CTES_TEMPLATE
from reelmill.plans.recommendations_sql import RECOMMENDED_CTES

# Defines `merged_<table>` with the latest version of each key. Must follow MESSAGES_CTES.
MERGED_CTES = for_each_table(
    """
versions_{table} AS (
    SELECT *, false AS is_message FROM {table}
    UNION ALL BY NAME SELECT *, true AS is_message FROM sent_{table}),
merged_{table} AS (
    SELECT {columns} FROM versions_{table}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key}
        ORDER BY last_update DESC NULLS LAST, is_message DESC,
                 event_time DESC, partition_no DESC, msg_offset DESC))""",
    ",",
)

REFRESH_RECOMMENDATIONS_FROM_LOG = f"""
WITH {MESSAGES_CTES}, {MERGED_CTES}, {FACTS_CTES_TEMPLATE.format(prefix="merged_")}, {RECOMMENDED_CTES} FROM recommended"""

FILM_PRICE_HISTORY = f"""
WITH {MESSAGES_CTES}, {MERGED_CTES},
counted AS (
    SELECT *, (rental_rate, rental_duration, rating) AS terms
    FROM versions_film WHERE last_update IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY film_id, last_update
        ORDER BY is_message DESC, event_time DESC, partition_no DESC, msg_offset DESC)),
changes AS (
    FROM counted
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY film_id ORDER BY last_update))
SELECT film_id, last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY film_id ORDER BY last_update) AS valid_to,
       rental_rate, rental_duration, rating
FROM changes"""
