-- Mean arrival delay per busy route.
SELECT
    o.airport AS origin, o.state AS origin_state,
    d.airport AS destination, d.state AS destination_state,
    CAST(sum(arrival_delay) // nullif(count(arrival_delay), 0) AS BIGINT) AS avg_arrival_delay
FROM fact_flight
JOIN dim_airport o ON o.airport_key = origin_airport_key
JOIN dim_airport d ON d.airport_key = dest_airport_key
GROUP BY ALL
HAVING count(*) > 50
ORDER BY avg_arrival_delay DESC NULLS LAST
