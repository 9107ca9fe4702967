-- The five routes with the most late minutes per airline and year.
SELECT
    a.iata_code AS airline_code,
    year,
    (row_number() OVER (
        PARTITION BY a.iata_code, year ORDER BY sum(arrival_delay) DESC, o.iata_code, d.iata_code
    ))::INTEGER AS route_rank,
    o.iata_code AS origin_code,
    d.iata_code AS destination_code,
    count(*) AS late_flights,
    sum(arrival_delay)::BIGINT AS late_minutes,
    100e0 * late_minutes
        / sum(sum(arrival_delay)) OVER (PARTITION BY a.iata_code, year) AS share_pct
FROM fact_flight
JOIN dim_date USING (date_key)
JOIN dim_airline a USING (airline_key)
JOIN dim_airport o ON o.airport_key = origin_airport_key
JOIN dim_airport d ON d.airport_key = dest_airport_key
WHERE arrival_delay > 0
GROUP BY a.iata_code, year, o.iata_code, d.iata_code
QUALIFY route_rank <= 5
