-- How much each aircraft flew in each year.
WITH days AS (
    SELECT
        tail_number, year,
        CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS flight_date,
        count(*) AS day_legs,
        sum(distance) AS day_distance
    FROM flights
    WHERE coalesce(cancelled, 0) = 0 AND tail_number IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        lead(flight_date) OVER (PARTITION BY tail_number, year ORDER BY flight_date) AS next_date
    FROM days
)
SELECT
    tail_number, year, sum(day_legs)::BIGINT AS legs, sum(day_distance)::BIGINT AS total_distance,
    count(*) AS active_days, max(day_legs) AS max_legs_per_day,
    coalesce(max(next_date - flight_date - 1), 0)::INTEGER AS longest_idle_days
FROM gaps
GROUP BY ALL
