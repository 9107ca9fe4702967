-- Nearest-rank percentiles of arrival delay per airline and month.
WITH months AS (
    SELECT
        iata_code AS airline_code, year, month, count(*) AS measured,
        list(arrival_delay ORDER BY arrival_delay) AS delays
    FROM fact_flight
    JOIN dim_airline USING (airline_key)
    JOIN dim_date USING (date_key)
    WHERE arrival_delay IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE delays,
    delays[(50 * measured + 99) // 100] AS p50,
    delays[(90 * measured + 99) // 100] AS p90,
    delays[(99 * measured + 99) // 100] AS p99,
    delays[measured] AS max_delay
FROM months
