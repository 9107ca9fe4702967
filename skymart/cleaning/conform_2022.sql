-- The 2022 feed as typed canonical records.
WITH markers AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS marker
),
parsed AS (
    SELECT
        *,
        list_transform(
            [year, month, day, distance, arrival_delay, departure_delay, cancelled],
            lambda v: CASE
                WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trunc(TRY_CAST(v AS DOUBLE)) AS INTEGER)
            END
        ) AS numbers
    FROM feed_2022
)
SELECT
    numbers[1] AS year,
    numbers[2] AS month,
    numbers[3] AS day,
    CASE WHEN airline NOT IN (FROM markers) THEN airline END AS airline,
    CASE WHEN tail_number NOT IN (FROM markers) THEN tail_number END AS tail_number,
    CASE WHEN origin_airport NOT IN (FROM markers) THEN origin_airport END AS origin_airport,
    CASE
        WHEN destination_airport NOT IN (FROM markers) THEN destination_airport
    END AS destination_airport,
    numbers[4] AS distance,
    numbers[5] AS arrival_delay,
    numbers[6] AS departure_delay,
    CASE WHEN departure_time NOT IN (FROM markers) THEN departure_time END AS departure_time,
    numbers[7] AS cancelled,
    CASE
        WHEN cancellation_reason NOT IN (FROM markers) THEN cancellation_reason
    END AS cancellation_reason
FROM parsed
