-- The CSV files and lines that cannot be used, with the reason.
WITH split AS (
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
        list_has_all(keys, [
            'year', 'month', 'day', 'airline', 'tail_number', 'origin_airport',
            'destination_airport', 'distance', 'arrival_delay', 'departure_delay',
            'departure_time', 'cancelled', 'cancellation_reason'
        ]) IS TRUE AS loadable
    FROM split
    WHERE is_header
)
SELECT
    file_name,
    line_no,
    CASE
        WHEN is_header AND fields IS NULL THEN 'broken_header'
        WHEN NOT loadable THEN if(is_header, 'missing_columns', NULL)
        WHEN line_text = '' THEN 'empty_line'
        WHEN fields IS NULL THEN 'broken_line'
        WHEN len(fields) > len(keys) THEN 'too_many_fields'
    END AS reason,
    line_text
FROM split
JOIN headers USING (file_name)
WHERE reason IS NOT NULL
