-- Whether each CSV file has the canonical columns.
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
        coalesce(fields, []) AS names,
        list_transform(names, lambda v: translate(
            trim(v, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS keys,
        list_filter([
            'year', 'month', 'day', 'airline', 'tail_number', 'origin_airport',
            'destination_airport', 'distance', 'arrival_delay', 'departure_delay',
            'departure_time', 'cancelled', 'cancellation_reason'
        ], lambda v: NOT list_contains(keys, v)) AS missing
    FROM split
    WHERE is_header
),
sizes AS (
    SELECT file_name, count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines
    FROM split
    GROUP BY ALL
)
SELECT
    file_name,
    len(names)::INTEGER AS header_fields,
    len(list_filter(names, lambda v: v LIKE ' %' OR v LIKE '% '))::INTEGER AS padded_names,
    (len(names) - 13 + len(missing))::INTEGER AS extra_fields,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    len(missing) = 0 AS loadable,
    data_lines
FROM headers
JOIN sizes USING (file_name)
