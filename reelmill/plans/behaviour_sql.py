"""DuckDB reference queries for the customer behaviour analytics."""

from reelmill.plans.facts_sql import FACTS_CTES, LOANS_CTE

COHORT_RETENTION = """
WITH dated AS (
    SELECT *, min(rental_date) OVER (PARTITION BY customer_id) AS first_rental,
           date_trunc('month', first_rental)::date AS cohort_month
    FROM rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, rental_date)::int AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_VALUE_SCORES = """
WITH customers AS (
    SELECT customer_id, max(rental_date) AS latest_rental_date, count(*) AS rentals,
           sum(coalesce(rental_rate, 0))::decimal(20, 2) AS spend, count(*) OVER () AS n
    FROM (SELECT DISTINCT * FROM rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL)
    LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    GROUP BY customer_id)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY latest_rental_date) - 1) // n)::int AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY rentals) - 1) // n)::int AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::int AS spend_score
FROM customers"""

CATEGORY_AFFINITY = f"""
WITH {FACTS_CTES},
members AS (
    SELECT customer_id, category_name, count(*) OVER (PARTITION BY category_name) AS size
    FROM facts WHERE customer_id IS NOT NULL AND category_name IS NOT NULL
    GROUP BY customer_id, category_name)
SELECT a.category_name, b.category_name AS other_category, count(*) AS shared_customers,
       count(*) / a.size AS confidence,
       count(*) * (SELECT count(DISTINCT customer_id) FROM members) / (a.size * b.size) AS lift
FROM members a JOIN members b USING (customer_id) WHERE a.category_name != b.category_name
GROUP BY a.category_name, b.category_name, a.size, b.size"""

FAVOURITE_CATEGORY_SHIFTS = f"""
WITH {FACTS_CTES},
favourites AS (
    SELECT customer_id, date_trunc('quarter', rental_date)::date AS quarter_start, category_name
    FROM facts
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL AND category_name IS NOT NULL
    GROUP BY customer_id, quarter_start, category_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, quarter_start
        ORDER BY count(*) DESC, max(rental_date) DESC, category_name))
SELECT b.quarter_start, a.category_name AS from_category, b.category_name AS to_category,
       count(*) AS customers
FROM favourites a JOIN favourites b USING (customer_id)
WHERE b.quarter_start = a.quarter_start + INTERVAL 3 MONTH GROUP BY ALL"""

TRENDING_FILMS = f"""
WITH {LOANS_CTE},
weekly AS (
    SELECT film_id, date_trunc('week', rental_date)::date AS week_start, count(*) AS rentals
    FROM loans WHERE rental_date IS NOT NULL GROUP BY ALL)
SELECT w.week_start, category_name, w.film_id, w.rentals,
       coalesce(p.rentals, 0) AS previous_rentals,
       row_number() OVER (
           PARTITION BY w.week_start, category_name
           ORDER BY w.rentals - previous_rentals DESC, w.rentals DESC, w.film_id) AS trend_rank
FROM weekly w JOIN shelves s ON s.film_id = w.film_id
LEFT JOIN weekly p ON p.film_id = w.film_id AND p.week_start = w.week_start - 7
WHERE w.rentals > previous_rentals QUALIFY trend_rank <= 3"""
