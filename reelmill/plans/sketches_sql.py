"""DuckDB reference queries for the exact values that the sketches estimate."""

from reelmill.plans.facts_sql import LOANS_CTE

EXACT_CATEGORY_AUDIENCE = f"""
WITH {LOANS_CTE}
SELECT category_name, period, count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest([strftime(rental_date, '%Y-%m'), 'all']) AS period
      FROM loans JOIN shelves USING (film_id)
      WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL)
GROUP BY ALL"""

SORTED_LOAN_SECONDS = f"""
WITH {LOANS_CTE}
SELECT category_name,
       list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) // 1000000)) AS lengths
FROM loans JOIN shelves USING (film_id) WHERE return_date >= rental_date GROUP BY ALL"""

EXACT_ENTITY_ROWS = """
SELECT 'customer' AS dimension, customer_id AS entity_id, count(*) AS n
FROM rental WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'film', film_id, count(*)
FROM rental JOIN inventory USING (inventory_id) WHERE film_id IS NOT NULL GROUP BY ALL"""
