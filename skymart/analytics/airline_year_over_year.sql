-- Each airline's month beside the same month of its latest earlier year.
WITH months AS (
    SELECT
        iata_code AS airline_code, year, month, count(*) AS flights,
        CAST(sum(arrival_delay) // nullif(count(arrival_delay), 0) AS BIGINT) AS avg_arrival_delay
    FROM fact_flight
    JOIN dim_airline USING (airline_key)
    JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT
    m.*,
    p.year AS prior_year,
    p.flights AS prior_flights,
    p.avg_arrival_delay AS prior_avg_arrival_delay,
    100e0 * (m.flights - p.flights) / p.flights AS flights_change_pct
FROM months m
ASOF LEFT JOIN months p ON m.airline_code = p.airline_code AND m.month = p.month AND m.year > p.year
