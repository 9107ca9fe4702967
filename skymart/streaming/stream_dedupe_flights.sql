-- Each distinct canonical record once.
SELECT DISTINCT * EXCLUDE (record_id, source_year) FROM flights
