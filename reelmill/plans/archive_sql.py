"""DuckDB reference query for the archive manifest."""

ARCHIVE_RENTALS_BY_MONTH = """
SELECT coalesce(strftime(rental_date, '%Y-%m'), 'unknown') AS rental_month,
       count(DISTINCT rental_id) AS rentals,
       count(DISTINCT rental_id) FILTER (return_date IS NULL) AS open_rentals,
       count(*) - rentals AS repeats_dropped,
       min(rental_id) AS min_rental_id, max(rental_id) AS max_rental_id
FROM rental GROUP BY rental_month"""
