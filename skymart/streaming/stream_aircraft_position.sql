-- Each aircraft's totals and last leg once all flights have arrived.
SELECT
    tail_number,
    count(*) OVER (PARTITION BY tail_number) AS legs,
    (sum(distance) OVER (PARTITION BY tail_number))::BIGINT AS total_distance,
    record_id AS last_record_id,
    CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS last_date,
    departure_time AS last_departure_time,
    destination_airport AS last_airport
FROM flights
WHERE coalesce(cancelled, 0) = 0 AND tail_number IS NOT NULL AND last_date IS NOT NULL
    AND regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
QUALIFY row_number() OVER (
    PARTITION BY tail_number ORDER BY last_date DESC, departure_time DESC, record_id DESC
) = 1
