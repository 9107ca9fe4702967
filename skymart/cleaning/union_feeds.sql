-- The columns that the three feeds share, tagged by year.
WITH markers AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS marker
),
parsed_2022 AS (
    SELECT
        *,
        list_transform(
            [year, month, day, arrival_delay, departure_delay],
            lambda v: CASE
                WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trunc(TRY_CAST(v AS DOUBLE)) AS INTEGER)
            END
        ) AS numbers
    FROM feed_2022
),
parsed_2023 AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(flightdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND flightdate NOT LIKE '0000%'
            THEN TRY_CAST(flightdate AS DATE)
        END AS flown_on
    FROM feed_2023
    LEFT JOIN carrier_names ON airline_name = airline
)
SELECT
    2015 AS source_year, year, month, day, airline, origin_airport, destination_airport,
    TRY_CAST(trunc(arrival_delay) AS INTEGER) AS arrival_delay,
    TRY_CAST(trunc(departure_delay) AS INTEGER) AS departure_delay
FROM feed_2015
UNION ALL
SELECT
    2022, numbers[1], numbers[2], numbers[3],
    CASE WHEN airline NOT IN (FROM markers) THEN airline END,
    CASE WHEN origin_airport NOT IN (FROM markers) THEN origin_airport END,
    CASE WHEN destination_airport NOT IN (FROM markers) THEN destination_airport END,
    numbers[4], numbers[5]
FROM parsed_2022
UNION ALL
SELECT
    2023, year(flown_on)::INTEGER, month(flown_on)::INTEGER, day(flown_on)::INTEGER,
    iata_code, dep_airport, arr_airport,
    TRY_CAST(trunc(arr_delay) AS INTEGER), TRY_CAST(trunc(dep_delay) AS INTEGER)
FROM parsed_2023
