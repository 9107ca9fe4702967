-- The known distance of each 2023 feed row's route, or failing that of its reverse.
WITH known AS (
    SELECT origin_airport, destination_airport, distance
    FROM flights
    WHERE distance > 0
    GROUP BY origin_airport, destination_airport, distance
    QUALIFY row_number() OVER (
        PARTITION BY origin_airport, destination_airport ORDER BY count(*) DESC, distance
    ) = 1
)
SELECT
    row_id, dep_airport, arr_airport,
    coalesce(there.distance, back.distance) AS distance,
    CASE
        WHEN there.distance IS NOT NULL THEN 'route'
        WHEN back.distance IS NOT NULL THEN 'reverse'
        ELSE 'none'
    END AS basis
FROM feed_2023
LEFT JOIN known there
    ON there.origin_airport = dep_airport AND there.destination_airport = arr_airport
LEFT JOIN known back ON back.origin_airport = arr_airport AND back.destination_airport = dep_airport
