-- Ten counts that describe the health of the star schema.
SELECT 'facts' AS check_name, count(*) AS row_count FROM fact_flight
UNION ALL
SELECT 'orphan_date', count(*) FROM fact_flight ANTI JOIN dim_date USING (date_key)
UNION ALL
SELECT 'orphan_airline', count(*) FROM fact_flight ANTI JOIN dim_airline USING (airline_key)
UNION ALL
SELECT 'orphan_origin', count(*)
FROM fact_flight ANTI JOIN dim_airport ON airport_key = origin_airport_key
UNION ALL
SELECT 'orphan_destination', count(*)
FROM fact_flight ANTI JOIN dim_airport ON airport_key = dest_airport_key
UNION ALL
SELECT 'unused_dates', count(*) FROM dim_date ANTI JOIN fact_flight USING (date_key)
UNION ALL
SELECT 'unused_airlines', count(*) FROM dim_airline ANTI JOIN fact_flight USING (airline_key)
UNION ALL
SELECT 'unused_airports', count(*)
FROM dim_airport
WHERE airport_key NOT IN (SELECT unnest([origin_airport_key, dest_airport_key]) FROM fact_flight)
UNION ALL
SELECT 'impossible_date_facts', count(*)
FROM fact_flight JOIN dim_date USING (date_key)
WHERE CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END IS NULL
UNION ALL
SELECT 'repeated_facts', (SELECT count(*) FROM fact_flight) - count(*)
FROM (SELECT DISTINCT * EXCLUDE flight_id FROM fact_flight)
