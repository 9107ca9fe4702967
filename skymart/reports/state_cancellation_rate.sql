-- Cancellation rate per busy destination state.
SELECT
    state AS dest_state,
    100e0 * count(*) FILTER (cancelled_flag <> 0) / count(*) AS cancellation_rate
FROM fact_flight
JOIN dim_airport ON airport_key = dest_airport_key
GROUP BY ALL
HAVING count(*) > 50
ORDER BY cancellation_rate DESC
