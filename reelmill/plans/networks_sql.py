"""DuckDB SQL equivalents of the graph jobs."""

from reelmill.plans.facts_sql import LOANS_CTE

_ACTOR_LINKS_CTES = """
roles AS (
    SELECT DISTINCT actor_id, film_id FROM film_actor JOIN actor USING (actor_id)
    WHERE film_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.actor_id, b.actor_id AS other FROM roles a JOIN roles b USING (film_id))"""

CAST_COMPONENTS = f"""
WITH RECURSIVE {_ACTOR_LINKS_CTES},
reached AS (
    SELECT actor_id, actor_id AS origin
    FROM actor ANTI JOIN (FROM links WHERE other < actor_id) USING (actor_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (actor_id) WHERE origin < other)
SELECT actor_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY actor_id"""

ACTOR_DISTANCES = f"""
WITH RECURSIVE {_ACTOR_LINKS_CTES},
busiest AS (
    SELECT actor_id FROM actor LEFT JOIN roles USING (actor_id)
    GROUP BY actor_id ORDER BY count(film_id) DESC, actor_id LIMIT 1),
reached(actor_id, distance) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM busiest
    UNION ALL
    SELECT DISTINCT other, distance + 1 FROM reached JOIN links USING (actor_id)
    WHERE other NOT IN (SELECT actor_id FROM recurring.reached))
SELECT actor_id, (FROM busiest) AS source_actor_id, distance
FROM actor LEFT JOIN reached USING (actor_id)"""

_PAGERANK_ITERATION_CTES = ",".join(
    f"""
scores{iteration + 1} AS MATERIALIZED (
    SELECT film_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores{iteration}
        WHERE film_id NOT IN (SELECT src FROM edges)
    ) / n) AS score
    FROM scores0 LEFT JOIN (
        SELECT dst AS film_id, sum(score * part) AS received
        FROM scores{iteration} JOIN edges ON src = film_id GROUP BY dst) USING (film_id))"""
    for iteration in range(20)
)

FILM_PAGERANK = f"""
WITH {LOANS_CTE},
steps AS (
    SELECT film_id AS src,
           lead(film_id) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS dst
    FROM loans WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL AND film_id IS NOT NULL),
edges AS MATERIALIZED (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS part
    FROM steps WHERE src != dst GROUP BY src, dst),
scores0 AS MATERIALIZED (
    SELECT src AS film_id, count(*) OVER () AS n, 1 / n AS score FROM steps GROUP BY src),
{_PAGERANK_ITERATION_CTES}
SELECT film_id, score FROM scores20"""
