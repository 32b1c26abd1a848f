"""DuckDB reference SQL for the streaming rental views after the topic is fully consumed."""

from reelmill.operators.decode_sql import MESSAGES_CTES

STREAM_CATEGORY_COUNTS = f"""
WITH {MESSAGES_CTES}
SELECT customer_id, name AS category_name, count(DISTINCT rental_id) AS rental_count,
       max(rental_date) AS latest_rental_date
FROM sent_rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
JOIN film_category USING (film_id) JOIN category USING (category_id) GROUP BY ALL"""

STREAM_FILM_DEMAND = f"""
WITH {MESSAGES_CTES}
SELECT window_start, film_id, count(*) AS rentals
FROM (SELECT film_id, rental_date::date - unnest(range(7))::int AS window_start
      FROM (SELECT DISTINCT rental_id, inventory_id, rental_date FROM sent_rental)
      JOIN inventory USING (inventory_id) WHERE film_id IS NOT NULL AND rental_date IS NOT NULL)
GROUP BY ALL"""

STREAM_COPY_STATUS = f"""
WITH {MESSAGES_CTES}
SELECT inventory_id, if(return_date IS NULL, 'out', 'on_shelf') AS status,
       coalesce(return_date, rental_date) AS status_since, rental_id, customer_id
FROM sent_rental WHERE inventory_id IS NOT NULL AND rental_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY inventory_id
    ORDER BY rental_date DESC, rental_id DESC, last_update DESC NULLS LAST,
             event_time DESC, partition_no DESC, msg_offset DESC)"""

STREAM_CUSTOMER_VISITS = f"""
WITH {MESSAGES_CTES},
moments AS (
    SELECT customer_id, rental_date, count(DISTINCT rental_id) AS loans,
           rental_date - lag(rental_date) OVER (
               PARTITION BY customer_id ORDER BY rental_date) AS pause
    FROM sent_rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
    GROUP BY customer_id, rental_date)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end,
       sum(loans)::bigint AS rentals
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
          PARTITION BY customer_id ORDER BY rental_date) AS visit
      FROM moments)
GROUP BY customer_id, visit"""

STREAM_CHECKOUT_RETURN_MATCH = f"""
WITH {MESSAGES_CTES},
checkouts AS (
    SELECT rental_id, min(event_time) AS checkout_time, checkout_time + INTERVAL 14 DAY AS deadline
    FROM sent_rental WHERE return_date IS NULL GROUP BY rental_id)
SELECT c.rental_id, checkout_time, min(r.event_time) AS return_time,
       CASE WHEN return_time IS NOT NULL THEN 'returned'
            WHEN deadline < (SELECT max(event_time) FROM sent_rental) THEN 'missing'
            ELSE 'waiting' END AS status
FROM checkouts c LEFT JOIN sent_rental r
    ON r.rental_id = c.rental_id AND r.return_date IS NOT NULL
   AND r.event_time BETWEEN checkout_time AND deadline
GROUP BY c.rental_id, checkout_time, deadline"""
