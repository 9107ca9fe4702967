-- The date dimension after the dates of all flights have been added.
WITH keyed AS (
    SELECT *, year::BIGINT * 10000 + month::BIGINT * 100 + day AS date_key FROM flights
)
SELECT date_key, year, month, day, false AS is_new FROM dim_date
UNION ALL
SELECT date_key, year, month, day, true
FROM keyed
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY source_year, record_id) = 1
