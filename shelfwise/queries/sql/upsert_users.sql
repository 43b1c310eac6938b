SELECT *
FROM (
    SELECT user_id, nullif(field2, '') AS location, CASE WHEN years BETWEEN 5 AND 120 THEN years END AS age, line_id
    FROM (SELECT *, try_cast(regexp_replace(field3, '[^0-9]', '', 'g') AS INTEGER) AS years FROM staged_lines)
    WHERE feed = 'users' AND user_id IS NOT NULL AND coalesce(length(field2), 0) <= 250
    UNION ALL SELECT *, NULL FROM users
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC NULLS LAST) = 1
