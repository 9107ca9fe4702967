-- Total distance per route.
SELECT o.airport AS origin, d.airport AS destination, sum(distance)::BIGINT AS total_distance
FROM fact_flight
JOIN dim_airport o ON o.airport_key = origin_airport_key
JOIN dim_airport d ON d.airport_key = dest_airport_key
GROUP BY ALL
ORDER BY total_distance DESC NULLS LAST
