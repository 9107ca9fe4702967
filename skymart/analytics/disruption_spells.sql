-- Runs of consecutive days on which an origin lost at least a tenth of its departures.
WITH days AS (
    SELECT
        iata_code AS origin_code,
        CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS flight_date,
        count(*) AS flights,
        count(*) FILTER (cancelled_flag <> 0) AS cancellations
    FROM fact_flight
    JOIN dim_date USING (date_key)
    JOIN dim_airport ON airport_key = origin_airport_key
    WHERE flight_date IS NOT NULL
    GROUP BY ALL
),
disrupted AS (
    SELECT
        *,
        lag(flight_date) OVER (PARTITION BY origin_code ORDER BY flight_date) AS previous_date
    FROM days
    WHERE 10 * cancellations >= flights
),
spells AS (
    SELECT
        *,
        max(flight_date) FILTER (previous_date IS DISTINCT FROM flight_date - 1)
            OVER (PARTITION BY origin_code ORDER BY flight_date) AS first_date
    FROM disrupted
)
SELECT
    origin_code, first_date, max(flight_date) AS last_date, count(*)::INTEGER AS days,
    sum(flights)::BIGINT AS flights, sum(cancellations)::BIGINT AS cancellations
FROM spells
GROUP BY ALL
