-- Traffic at the levels total, year, month and airline.
SELECT
    CASE grouping(year, month, airline)
        WHEN 0 THEN 'airline' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    year, month, airline,
    count(*) AS flights,
    count(*) FILTER (cancelled_flag <> 0) AS cancellations,
    sum(distance)::BIGINT AS total_distance,
    CAST(sum(arrival_delay) // nullif(count(arrival_delay), 0) AS BIGINT) AS avg_arrival_delay
FROM fact_flight
JOIN dim_airline USING (airline_key)
JOIN dim_date USING (date_key)
GROUP BY ROLLUP (year, month, airline)
HAVING count(*) > 0
