-- The listed flights inside the standard window of file positions.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY source_year ORDER BY record_id) - 1 AS row_pos
    FROM flights
)
SELECT record_id, f.source_year, row_pos, f.airline, origin_airport, destination_airport
FROM placed f
SEMI JOIN airlines a ON a.source_year = f.source_year AND a.iata_code = f.airline
SEMI JOIN airports o ON o.source_year = f.source_year AND o.iata_code = f.origin_airport
SEMI JOIN airports d ON d.source_year = f.source_year AND d.iata_code = f.destination_airport
WHERE row_pos < 1450000 AND row_pos NOT BETWEEN 218995 AND 219005
