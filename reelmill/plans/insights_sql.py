"""DuckDB SQL equivalents of the customer insight jobs."""

from reelmill.plans.facts_sql import FACTS_CTES
from reelmill.plans.recommendations_sql import RECOMMENDED_CTES

_PEER_STATS_CTE = """
compared AS (
    SELECT *, count(*) OVER peers AS n,
           (rental_count * n - sum(rental_count) OVER peers) / n AS average_comparison,
           ceil(100 * rank() OVER (peers ORDER BY rental_count DESC) / n)::bigint AS top_percent,
           (sum(rental_count) OVER (PARTITION BY customer_id))::bigint AS total_count,
           100 * rental_count / total_count AS total_percentage
    FROM ranks WINDOW peers AS (PARTITION BY category_name))"""

CUSTOMER_TOTAL_COUNTS = f"""
WITH {FACTS_CTES}
SELECT customer_id, sum(rental_count)::bigint AS total_count, count(*) AS category_count
FROM ranks GROUP BY ALL"""

AVERAGE_CATEGORY_COUNT = f"""
WITH {FACTS_CTES}
SELECT category_name, count(*) AS customers, sum(r.rental_count)::bigint AS rental_count,
       avg(r.rental_count) AS average_count
FROM ranks r GROUP BY ALL"""

TOP_CATEGORY_INSIGHTS = f"""
WITH {FACTS_CTES}, {_PEER_STATS_CTE}
SELECT customer_id, category_name, rental_count, average_comparison, top_percent
FROM compared WHERE category_rank = 1"""

SECOND_CATEGORY_INSIGHTS = f"""
WITH {FACTS_CTES}, {_PEER_STATS_CTE}
SELECT customer_id, category_name, rental_count, total_count, total_percentage
FROM compared WHERE category_rank = 2"""

CUSTOMER_INSIGHT_REPORT = f"""
WITH {FACTS_CTES}, {RECOMMENDED_CTES}, {_PEER_STATS_CTE},
lines AS (
    SELECT *, (SELECT string_agg(film_id::varchar, ',' ORDER BY reco_rank, film_id)
               FROM recommended r
               WHERE r.customer_id IS NOT DISTINCT FROM c.customer_id
                 AND r.category_rank = c.category_rank) AS films
    FROM compared c)
SELECT a.customer_id, a.category_name AS first_category, a.rental_count AS first_count,
       a.average_comparison, a.top_percent, a.films AS first_films,
       b.category_name AS second_category, b.rental_count AS second_count,
       b.total_percentage AS second_percentage, b.films AS second_films
FROM (FROM lines WHERE category_rank = 1) a
LEFT JOIN (FROM lines WHERE category_rank = 2) b
    ON a.customer_id IS NOT DISTINCT FROM b.customer_id"""
