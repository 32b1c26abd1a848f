"""DuckDB SQL equivalents of the store reports."""

from reelmill.plans.facts_sql import LOANS_CTE

_METRICS = """
    count(*) AS rentals, count(DISTINCT customer_id) AS customers,
    sum(coalesce(rental_rate, 0))::decimal(20, 2) AS revenue"""

REVENUE_ROLLUP = f"""
WITH {LOANS_CTE},
priced AS (
    SELECT loans.*, rental_rate, date_trunc('month', rental_date)::date AS rental_month
    FROM loans JOIN film USING (film_id))
SELECT 3 AS detail_level, rental_month, store_id, category_name, {_METRICS}
FROM priced LEFT JOIN shelves USING (film_id) GROUP BY ALL
UNION ALL SELECT 2, rental_month, store_id, NULL, {_METRICS} FROM priced GROUP BY ALL
UNION ALL SELECT 1, rental_month, NULL, NULL, {_METRICS} FROM priced GROUP BY ALL
UNION ALL SELECT 0, NULL, NULL, NULL, {_METRICS} FROM priced HAVING count(*) > 0"""

OVERDUE_RENTALS = f"""
WITH {LOANS_CTE},
ended AS (
    SELECT *, rental_date + to_days(rental_duration) AS due_date,
           coalesce(return_date > '2025-01-01', true) AS still_out,
           if(still_out, TIMESTAMP '2025-01-01', return_date) AS loan_end
    FROM loans JOIN film USING (film_id))
SELECT rental_id, customer_id, film_id, due_date, still_out,
       ceil((epoch_us(loan_end) - epoch_us(due_date)) / 86400e6)::bigint AS days_late,
       if(still_out, replacement_cost, 0)::decimal(10, 2) AS value_at_risk
FROM ended WHERE loan_end > due_date"""

DOUBLE_BOOKED_COPIES = """
WITH returned AS (SELECT DISTINCT * FROM rental WHERE return_date > rental_date)
SELECT inventory_id, a.rental_id, b.rental_id AS other_rental_id,
       greatest(a.rental_date, b.rental_date) AS overlap_start,
       least(a.return_date, b.return_date) AS overlap_end
FROM returned a JOIN returned b USING (inventory_id)
WHERE a.rental_id < b.rental_id AND overlap_start < overlap_end"""

STOCK_UTILIZATION = """
WITH spans AS (
    SELECT inventory_id,
           greatest(date_trunc('second', rental_date), TIMESTAMP '2024-01-01') AS since,
           least(date_trunc('second', return_date), TIMESTAMP '2025-01-01') AS till
    FROM rental WHERE rental_date IS NOT NULL AND since < till),
stretches AS (
    SELECT inventory_id, sum(sum(step)) OVER in_time AS open_loans,
           date_diff('second', moment, lead(moment) OVER in_time) AS duration
    FROM (SELECT inventory_id, unnest([since, till]) AS moment, unnest([1, -1]) AS step FROM spans)
    GROUP BY inventory_id, moment
    WINDOW in_time AS (PARTITION BY inventory_id ORDER BY moment)),
time_out AS (
    SELECT inventory_id, sum(duration) AS total FROM stretches WHERE open_loans > 0 GROUP BY ALL)
SELECT store_id, film_id, count(*) AS copies, count(*) - count(total) AS idle_copies,
       coalesce(sum(total), 0)::bigint AS seconds_out,
       seconds_out / (copies * 366 * 86400) AS utilization
FROM inventory LEFT JOIN time_out USING (inventory_id) GROUP BY store_id, film_id"""

DAILY_OPEN_LOANS = f"""
WITH {LOANS_CTE},
calendar AS (
    SELECT store_id,
           unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::date AS loan_day
    FROM (SELECT DISTINCT store_id FROM inventory WHERE store_id IS NOT NULL)),
spans AS (
    SELECT store_id, rental_date::date AS since, return_date::date AS till
    FROM loans WHERE rental_date IS NOT NULL AND (return_date < rental_date) IS NOT TRUE)
SELECT store_id, loan_day, count(*) FILTER (since = loan_day) AS checkouts,
       count(*) FILTER (till = loan_day) AS returned,
       count(*) FILTER (since <= loan_day AND coalesce(till > loan_day, true)) AS open_loans
FROM calendar LEFT JOIN spans USING (store_id) GROUP BY ALL"""
