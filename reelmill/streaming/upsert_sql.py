"""DuckDB reference SQL for the rental table after all upserts."""

from reelmill.operators.decode_sql import MESSAGES_CTES
from reelmill.plans.refresh_sql import MERGED_CTES

UPSERT_RENTALS = f"WITH {MESSAGES_CTES}, {MERGED_CTES} FROM merged_rental"
