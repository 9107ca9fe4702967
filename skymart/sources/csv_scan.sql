-- The usable lines of the loadable CSV files as typed canonical records.
WITH markers AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS marker
),
split AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE
            WHEN line_text <> ''
                AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda v: if(v LIKE '"%', replace(v[2:-2], '""', '"'), v)
            )
        END AS fields
    FROM csv_lines
),
headers AS (
    SELECT
        file_name,
        list_transform(fields, lambda v: translate(
            trim(v, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS keys,
        list_transform([
            'year', 'month', 'day', 'airline', 'tail_number', 'origin_airport',
            'destination_airport', 'distance', 'arrival_delay', 'departure_delay',
            'departure_time', 'cancelled', 'cancellation_reason'
        ], lambda v: list_position(keys, v)) AS places
    FROM split
    WHERE is_header
),
picked AS (
    SELECT
        file_name,
        line_no,
        list_transform(places, lambda place: fields[place]) AS cells,
        list_transform(
            cells,
            lambda v: CASE
                WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trunc(TRY_CAST(v AS DOUBLE)) AS INTEGER)
            END
        ) AS numbers
    FROM split
    JOIN headers USING (file_name)
    WHERE NOT is_header AND list_count(places) = 13 AND len(fields) <= len(keys)
)
SELECT
    file_name,
    line_no,
    numbers[1] AS year,
    numbers[2] AS month,
    numbers[3] AS day,
    CASE WHEN cells[4] NOT IN (FROM markers) THEN cells[4] END AS airline,
    CASE WHEN cells[5] NOT IN (FROM markers) THEN cells[5] END AS tail_number,
    CASE WHEN cells[6] NOT IN (FROM markers) THEN cells[6] END AS origin_airport,
    CASE WHEN cells[7] NOT IN (FROM markers) THEN cells[7] END AS destination_airport,
    numbers[8] AS distance,
    numbers[9] AS arrival_delay,
    numbers[10] AS departure_delay,
    CASE WHEN cells[11] NOT IN (FROM markers) THEN cells[11] END AS departure_time,
    numbers[12] AS cancelled,
    CASE WHEN cells[13] NOT IN (FROM markers) THEN cells[13] END AS cancellation_reason
FROM picked
