WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(field3, ' *[+-]?[0-9]+ *') THEN field3 END AS number FROM staged_lines
), user_rows AS (
    SELECT *, user_id IS NULL OR (field3 IS NOT NULL AND try_cast(number AS INTEGER) IS NULL)
              OR coalesce(length(field2), 0) > 250 OR user_id IN (SELECT user_id FROM users)
              OR line_id > min(line_id) OVER (PARTITION BY user_id) AS bad
    FROM lines
    WHERE feed = 'users'
), known AS (
    SELECT user_id FROM users
    UNION SELECT user_id FROM user_rows WHERE file_name NOT IN (SELECT file_name FROM user_rows WHERE bad)
), rating_rows AS (
    SELECT *, user_id IS NULL OR (field3 IS NOT NULL AND try_cast(number AS SMALLINT) IS NULL)
              OR field2 IS NULL OR length(field2) > 45 OR user_id NOT IN (SELECT user_id FROM known)
              OR EXISTS (SELECT 1 FROM ratings WHERE user_id = lines.user_id AND isbn = lines.field2)
              OR line_id > min(line_id) OVER (PARTITION BY user_id, field2) AS bad
    FROM lines
    WHERE feed = 'ratings'
)
SELECT feed, file_name, count(bad) AS n_rows, count(*) FILTER (bad) AS n_bad, min(line_no) FILTER (bad) AS first_bad_line_no,
       n_bad = 0 AS accepted, CASE WHEN n_bad = 0 THEN n_rows ELSE 0 END AS n_appended
FROM (
    SELECT 'users' AS feed, file_name, line_no, bad FROM user_lines LEFT JOIN user_rows USING (line_id, file_name, line_no)
    UNION ALL SELECT 'ratings', file_name, line_no, bad FROM rating_lines LEFT JOIN rating_rows USING (line_id, file_name, line_no)
)
GROUP BY feed, file_name
