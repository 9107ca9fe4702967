-- Cancellation rates by year, origin state and destination state, with all subtotals.
SELECT
    grouping(year, o.state, d.state)::INTEGER AS rolled_up,
    year, o.state AS origin_state, d.state AS dest_state,
    count(*) AS flights,
    count(*) FILTER (cancelled_flag <> 0) AS cancellations,
    100e0 * count(*) FILTER (cancelled_flag <> 0) / count(*) AS cancellation_rate
FROM fact_flight
JOIN dim_date USING (date_key)
JOIN dim_airport o ON o.airport_key = origin_airport_key
JOIN dim_airport d ON d.airport_key = dest_airport_key
GROUP BY CUBE (year, o.state, d.state)
HAVING count(*) > 0
