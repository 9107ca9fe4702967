-- The staging table once all flights have arrived.
SELECT f.* REPLACE (
    CASE
        WHEN regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN departure_time
    END AS departure_time,
    (cancelled <> 0)::INTEGER AS cancelled
)
FROM flights f
SEMI JOIN airlines a ON a.source_year = f.source_year AND a.iata_code = f.airline
SEMI JOIN airports o ON o.source_year = f.source_year AND o.iata_code = f.origin_airport
SEMI JOIN airports d ON d.source_year = f.source_year AND d.iata_code = f.destination_airport
