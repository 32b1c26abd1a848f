"""DuckDB SQL equivalents of the base datasets."""

# Defines `facts`, `ranks` and `popularity`. `prefix` is prepended to the five source table names.
FACTS_CTES_TEMPLATE = """
facts AS (
    SELECT r.customer_id, f.film_id, f.title, c.name AS category_name, r.rental_date
    FROM {prefix}rental r
    JOIN {prefix}inventory i ON i.inventory_id = r.inventory_id
    JOIN {prefix}film f ON f.film_id = i.film_id
    JOIN {prefix}film_category link ON link.film_id = f.film_id
    JOIN {prefix}category c ON c.category_id = link.category_id),
ranks AS (
    SELECT customer_id, category_name, count(*) AS rental_count,
           max(rental_date) AS latest_rental_date,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY count(*) DESC, max(rental_date) DESC NULLS FIRST, category_name NULLS LAST
           ) AS category_rank
    FROM facts GROUP BY customer_id, category_name),
popularity AS (
    SELECT film_id, title, category_name,
           (sum(count(*)) OVER (PARTITION BY film_id))::bigint AS rental_counts
    FROM facts GROUP BY film_id, title, category_name)"""
FACTS_CTES = FACTS_CTES_TEMPLATE.format(prefix="")

# Defines `loans` (deduplicated rentals with film and store) and `shelves` (film-category pairs).
LOANS_CTE = """
loans AS (
    SELECT r.*, i.film_id, i.store_id
    FROM (SELECT DISTINCT * FROM rental) r JOIN inventory i USING (inventory_id)),
shelves AS (
    SELECT DISTINCT film_id, name AS category_name
    FROM film_category JOIN category USING (category_id) WHERE name IS NOT NULL)"""

RENTAL_FACTS = f"WITH {FACTS_CTES} FROM facts"

CUSTOMER_CATEGORY_RANKS = (
    f"WITH {FACTS_CTES} SELECT *, category_rank <= 2 AS in_top_two FROM ranks"
)

FILM_RENTAL_COUNTS = f"WITH {FACTS_CTES} FROM popularity"

WATCHED_FILMS = f"""
WITH {FACTS_CTES}
SELECT customer_id, film_id, count(*) AS fact_count, max(rental_date) AS latest_rental_date
FROM facts GROUP BY ALL"""
