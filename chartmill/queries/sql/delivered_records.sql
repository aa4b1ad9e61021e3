-- The records of the delivered files as lists of unquoted fields. Record 0 is the header.
SELECT file_id, file_name, (place - 1)::INT AS record_no, record,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
    SELECT file_id, file_name, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
        FROM feed_files
    )
)
