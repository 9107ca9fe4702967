-- The listed flights of the files that break no staging rule, numbered on from file to file.
WITH kept AS (
    SELECT
        CASE WHEN year < source_year THEN 1 WHEN month BETWEEN 1 AND 6 THEN 2 ELSE 3 END AS file_no,
        f.* REPLACE (
            CASE
                WHEN regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN departure_time
            END AS departure_time,
            (cancelled <> 0)::INTEGER AS cancelled
        )
    FROM flights f
    SEMI JOIN airlines a ON a.source_year = f.source_year AND a.iata_code = f.airline
    SEMI JOIN airports o ON o.source_year = f.source_year AND o.iata_code = f.origin_airport
    SEMI JOIN airports d ON d.source_year = f.source_year AND d.iata_code = f.destination_airport
),
refused AS (
    SELECT source_year, file_no
    FROM kept
    WHERE greatest(length(airline), length(origin_airport), length(destination_airport)) > 10
        OR length(tail_number) > 20 OR length(cancellation_reason) > 50
        OR departure_time[1:2] > '23' OR departure_time[4:5] > '59' OR departure_time[7:8] > '59'
)
SELECT
    record_id,
    source_year,
    file_no,
    row_number() OVER (PARTITION BY source_year ORDER BY file_no, record_id) AS flight_id,
    * EXCLUDE (record_id, source_year, file_no)
FROM kept
ANTI JOIN refused USING (source_year, file_no)
