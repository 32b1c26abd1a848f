"""DuckDB reference queries for recommendations.

These join each customer to every candidate film in their categories.
"""

from reelmill.plans.facts_sql import FACTS_CTES, FACTS_CTES_TEMPLATE

# Defines `unwatched` and `recommended`. Must follow the facts CTEs.
RECOMMENDED_CTES = """
unwatched AS (
    SELECT r.customer_id, category_name, category_rank, p.film_id, title, rental_counts
    FROM ranks r JOIN popularity p USING (category_name)
    ANTI JOIN (SELECT customer_id AS viewer, film_id AS seen FROM facts)
        ON viewer = r.customer_id AND seen = p.film_id),
recommended AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY customer_id, category_name ORDER BY rental_counts DESC, title NULLS LAST
    ) AS reco_rank
    FROM unwatched QUALIFY reco_rank <= 3)"""

CATEGORY_RECOMMENDATIONS = f"WITH {FACTS_CTES}, {RECOMMENDED_CTES} FROM recommended"

TOP_TWO_RECOMMENDATIONS = f"{CATEGORY_RECOMMENDATIONS} WHERE category_rank <= 2"

RECOMMENDATIONS_PREVIEW = f"""
{CATEGORY_RECOMMENDATIONS}
ORDER BY customer_id NULLS LAST, category_rank, reco_rank, film_id LIMIT 10"""

UNWATCHED_CANDIDATE_COUNTS = f"""
WITH {FACTS_CTES}, {RECOMMENDED_CTES}
SELECT customer_id, category_name,
       (SELECT count(*) FROM popularity p
        WHERE p.category_name = r.category_name) AS candidate_films,
       (SELECT count(*) FROM unwatched u
        WHERE u.category_name = r.category_name
          AND u.customer_id IS NOT DISTINCT FROM r.customer_id) AS unwatched_films
FROM ranks r WHERE category_name IS NOT NULL"""

RECOMMENDATION_BACKTEST = f"""
WITH past_rental AS (FROM rental WHERE rental_date < '2024-10-01'),
past_inventory AS (FROM inventory), past_film AS (FROM film),
past_film_category AS (FROM film_category), past_category AS (FROM category),
{FACTS_CTES_TEMPLATE.format(prefix="past_")}, {RECOMMENDED_CTES}
SELECT category_rank, reco_rank, count(*) AS recommendations,
       count(*) FILTER (EXISTS (
           FROM rental r JOIN inventory i USING (inventory_id)
           WHERE r.rental_date >= '2024-10-01'
             AND r.customer_id = recommended.customer_id AND i.film_id = recommended.film_id
       )) AS hits,
       hits / recommendations AS hit_rate
FROM recommended WHERE customer_id IS NOT NULL GROUP BY category_rank, reco_rank"""

RECOMMENDATION_COVERAGE = f"""
WITH {FACTS_CTES}, {RECOMMENDED_CTES},
exposure AS (
    SELECT *, (SELECT count(*) FROM recommended r
               WHERE r.category_name = listed.category_name AND r.film_id = listed.film_id) AS n
    FROM (SELECT DISTINCT name AS category_name, film_id
          FROM film JOIN film_category USING (film_id) JOIN category USING (category_id)
          WHERE name IS NOT NULL) listed)
SELECT category_name, count(*) AS catalog_films, sum(n)::bigint AS recommendations,
       count(*) FILTER (n > 0) AS recommended_films, recommended_films / catalog_films AS coverage,
       first(film_id ORDER BY n DESC, film_id) FILTER (n > 0) AS top_film_id,
       max(n) / nullif(sum(n), 0) AS top_film_share
FROM exposure GROUP BY category_name"""
