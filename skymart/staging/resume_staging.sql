-- The listed flights per year and airline, each staged once.
SELECT
    f.source_year, f.airline, count(*) AS flights, count(DISTINCT record_id) AS records,
    sum(distance)::BIGINT AS total_distance
FROM flights f
SEMI JOIN airlines a ON a.source_year = f.source_year AND a.iata_code = f.airline
SEMI JOIN airports o ON o.source_year = f.source_year AND o.iata_code = f.origin_airport
SEMI JOIN airports d ON d.source_year = f.source_year AND d.iata_code = f.destination_airport
GROUP BY ALL
