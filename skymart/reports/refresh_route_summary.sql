-- The route summary of all facts taken at once.
SELECT
    origin_airport_key,
    dest_airport_key,
    count(*) AS flights,
    count(*) FILTER (cancelled_flag <> 0) AS cancellations,
    sum(distance)::BIGINT AS total_distance,
    CAST(sum(arrival_delay) // nullif(count(arrival_delay), 0) AS BIGINT) AS avg_arrival_delay,
    100e0 * count(*) FILTER (cancelled_flag <> 0) / count(*) AS cancellation_rate
FROM fact_flight
GROUP BY ALL
