"""DuckDB reference queries for the discovery recommenders, using brute-force all-pairs joins."""

from reelmill.plans.facts_sql import FACTS_CTES, LOANS_CTE
from reelmill.plans.recommendations_sql import RECOMMENDED_CTES

_VIEWINGS_CTE = """
viewings AS (
    SELECT customer_id, film_id, count(*) OVER (PARTITION BY film_id) AS viewers,
           count(*) OVER (PARTITION BY customer_id) AS films
    FROM loans WHERE customer_id IS NOT NULL AND film_id IS NOT NULL
    GROUP BY customer_id, film_id)"""

ACTOR_RECOMMENDATIONS = f"""
WITH {LOANS_CTE},
roles AS (
    SELECT DISTINCT actor_id, first_name, last_name, film_id, title
    FROM film_actor JOIN actor USING (actor_id) JOIN film USING (film_id)),
favourites AS (
    SELECT customer_id, actor_id, count(*) AS actor_rentals
    FROM loans JOIN roles USING (film_id) WHERE customer_id IS NOT NULL
    GROUP BY customer_id, actor_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, actor_id) = 1)
SELECT f.customer_id, actor_id, first_name, last_name, actor_rentals, film_id, title, film_rentals,
       row_number() OVER (
           PARTITION BY f.customer_id ORDER BY film_rentals DESC, title NULLS LAST, film_id
       ) AS reco_rank
FROM favourites f JOIN roles r USING (actor_id)
JOIN (SELECT film_id, count(*) AS film_rentals FROM loans GROUP BY ALL) USING (film_id)
WHERE NOT EXISTS (FROM loans l WHERE l.customer_id = f.customer_id AND l.film_id = r.film_id)
QUALIFY reco_rank <= 3"""

IN_STOCK_RECOMMENDATIONS = f"""
WITH {FACTS_CTES}, {RECOMMENDED_CTES}, {LOANS_CTE},
homes AS (
    SELECT customer_id, store_id FROM loans WHERE store_id IS NOT NULL
    GROUP BY customer_id, store_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1),
taken AS (
    SELECT inventory_id FROM loans
    QUALIFY return_date IS NULL AND 1 = row_number() OVER (
        PARTITION BY inventory_id ORDER BY rental_date DESC NULLS LAST, rental_id DESC)),
stock AS (
    SELECT store_id, film_id, count(*) AS shelf_copies
    FROM inventory ANTI JOIN taken USING (inventory_id) GROUP BY ALL)
SELECT customer_id, store_id, category_name, film_id, title, rental_counts, shelf_copies,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY rental_counts DESC, title NULLS LAST, film_id
       ) AS reco_rank
FROM unwatched JOIN homes USING (customer_id) JOIN stock USING (store_id, film_id)
WHERE category_rank = 1 QUALIFY reco_rank <= 3"""

COLD_START_SIMILAR_FILMS = f"""
WITH {LOANS_CTE},
casts AS (
    SELECT DISTINCT film_id, actor_id,
           (SELECT count(*) FROM loans l WHERE l.film_id = f.film_id) AS n
    FROM film f JOIN film_actor USING (film_id))
SELECT a.film_id, b.film_id AS similar_film_id, count(*) AS shared_actors, b.n AS similar_rentals,
       row_number() OVER (
           PARTITION BY a.film_id ORDER BY count(*) DESC, b.n DESC, b.film_id) AS similar_rank
FROM casts a JOIN casts b USING (actor_id) WHERE a.n = 0 AND b.n > 0
GROUP BY a.film_id, b.film_id, b.n QUALIFY similar_rank <= 3"""

ALSO_RENTED_FILMS = f"""
WITH {LOANS_CTE}, {_VIEWINGS_CTE}
SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared_customers,
       count(*) / sqrt(a.viewers * b.viewers) AS cosine,
       row_number() OVER (
           PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id) AS neighbour_rank
FROM viewings a JOIN viewings b USING (customer_id) WHERE a.film_id != b.film_id
GROUP BY a.film_id, b.film_id, a.viewers, b.viewers HAVING count(*) >= 2
QUALIFY neighbour_rank <= 5"""

APPROX_SIMILAR_CUSTOMERS = f"""
WITH {LOANS_CTE}, {_VIEWINGS_CTE}
SELECT a.customer_id, b.customer_id AS other_customer_id, count(*) AS shared_films,
       count(*) / (a.films + b.films - count(*)) AS jaccard
FROM viewings a JOIN viewings b USING (film_id)
WHERE a.customer_id < b.customer_id AND a.films >= 5 AND b.films >= 5
GROUP BY a.customer_id, b.customer_id, a.films, b.films HAVING jaccard >= 0.5"""

FREQUENT_FILM_BUNDLES = f"""
WITH RECURSIVE {LOANS_CTE},
baskets AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, staff_id, rental_date) AS basket,
           film_id
    FROM loans WHERE customer_id + staff_id + film_id IS NOT NULL AND rental_date IS NOT NULL),
subsets AS (
    SELECT basket, [film_id] AS films FROM baskets
    UNION ALL
    SELECT basket, list_append(films, film_id)
    FROM subsets JOIN baskets USING (basket) WHERE film_id > films[-1])
SELECT array_to_string(films, ',') AS film_ids, len(films)::int AS bundle_size,
       count(*) AS checkouts
FROM subsets WHERE len(films) >= 2 GROUP BY films HAVING count(*) >= 3"""
