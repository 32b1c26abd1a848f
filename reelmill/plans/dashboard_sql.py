"""DuckDB reference queries for the dashboard charts."""

from reelmill.plans.recommendations_sql import CATEGORY_RECOMMENDATIONS

DASHBOARD_CATEGORY_PIE = f"""
SELECT category_name, sum(category_rank)::bigint AS sum_category_rank
FROM ({CATEGORY_RECOMMENDATIONS}) GROUP BY category_name"""

DASHBOARD_RANK_BAR = f"""
SELECT category_rank, sum(category_rank)::bigint AS sum_category_rank,
       sum(rental_counts)::bigint AS sum_rental_counts,
       row_number() OVER (ORDER BY sum(rental_counts) DESC, category_rank) AS bar_position
FROM ({CATEGORY_RECOMMENDATIONS}) GROUP BY category_rank QUALIFY bar_position <= 10000"""
