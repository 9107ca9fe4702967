-- Cancellation rate per busy route.
SELECT
    o.airport AS origin, d.airport AS destination,
    100e0 * count(*) FILTER (cancelled_flag <> 0) / count(*) AS cancellation_rate
FROM fact_flight
JOIN dim_airport o ON o.airport_key = origin_airport_key
JOIN dim_airport d ON d.airport_key = dest_airport_key
GROUP BY ALL
HAVING count(*) > 50
ORDER BY cancellation_rate DESC
