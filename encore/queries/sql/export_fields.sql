-- The fields of every non-empty line, unquoted; null where the quoting is broken.
SELECT
    row_id,
    file_name,
    row_id = min(row_id) OVER (PARTITION BY file_name) AS is_header,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (
    SELECT *, array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''
    ) AS line
    FROM account_exports
    WHERE octet_length(raw_line) > 0
)
