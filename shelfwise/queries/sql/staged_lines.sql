-- The data lines of both CSV feeds, split into their three fields.
WITH matched AS (
    SELECT *, regexp_extract(
        line || ';', '^((?:"(?:[^"]|"")*"|[^";]*);)((?:"(?:[^"]|"")*"|[^";]*);)((?:"(?:[^"]|"")*"|[^";]*);)$', ['a', 'b', 'c']
    ) AS parts
    FROM (SELECT 'users' AS feed, * FROM user_lines UNION ALL SELECT 'ratings', * FROM rating_lines)
    WHERE line_no <> 1
), unquoted AS (
    SELECT *, [
        CASE WHEN part LIKE '"%' THEN replace(substr(part, 2, length(part) - 3), '""', '"') ELSE nullif(rtrim(part, ';'), '') END
        FOR part IN [parts.a, parts.b, parts.c]
    ] AS fields
    FROM matched
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') THEN try_cast(fields[1] AS BIGINT) END AS user_id,
           parts.a = '' OR (fields[1] IS NOT NULL AND user_id IS NULL) AS malformed
    FROM unquoted
)
SELECT feed, line_id, file_name, line_no, landed_at, malformed, user_id,
       CASE WHEN NOT malformed THEN fields[2] END AS field2, CASE WHEN NOT malformed THEN fields[3] END AS field3
FROM judged
