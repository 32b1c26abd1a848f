"""DuckDB reference query for the point-in-time join of rentals to copy and film versions."""

from reelmill.operators.decode_sql import MESSAGES_CTES
from reelmill.plans.refresh_sql import MERGED_CTES


def _as_of_join_sql(rentals: str, table: str, key: str, columns: str) -> str:
    return f"""
    SELECT r.*, {columns} FROM {rentals} r LEFT JOIN versions_{table} v USING ({key})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rental_id
        ORDER BY if(last_update <= rental_date, last_update, NULL) DESC NULLS LAST,
                 last_update NULLS LAST, is_message DESC,
                 event_time DESC, partition_no DESC, msg_offset DESC)"""


RENTAL_STAR_SCHEMA = f"""
WITH {MESSAGES_CTES}, {MERGED_CTES},
rentals AS (
    SELECT rental_id, rental_date, return_date, customer_id, inventory_id FROM merged_rental),
with_copy AS ({_as_of_join_sql("rentals", "inventory", "inventory_id", "store_id, film_id")})
{_as_of_join_sql("with_copy", "film", "film_id", "title, rating, rental_duration, rental_rate")}"""
