WITH user_rows AS (SELECT user_id, length(location) > 250 AS invalid FROM users),
judged AS (
    SELECT 'books_' || coalesce(pub_year::VARCHAR, 'null') AS delivery,
           pages < 1 OR msrp_cents < 0 OR pub_month NOT BETWEEN 1 AND 12
               OR count(isbn10) OVER (PARTITION BY isbn10) > 1 AS invalid,
           publisher_id IS NOT NULL
               AND publisher_id NOT IN (SELECT name_id FROM catalog_names WHERE kind = 'publisher') AS no_publisher,
           language_code IS NOT NULL
               AND language_code NOT IN (SELECT name FROM catalog_names WHERE kind = 'language') AS no_language,
           false AS no_user
    FROM books
    UNION ALL
    SELECT 'users', invalid, false, false, false FROM user_rows
    UNION ALL
    SELECT 'ratings', length(isbn) > 45, false, false,
           EXISTS (SELECT 1 FROM user_rows WHERE invalid) OR user_id NOT IN (SELECT user_id FROM users)
    FROM ratings
)
SELECT delivery, count(*) AS n_rows, count(*) FILTER (invalid) AS n_invalid,
       count(*) FILTER (no_publisher) AS n_no_publisher, count(*) FILTER (no_language) AS n_no_language,
       count(*) FILTER (no_user) AS n_no_user,
       CASE WHEN n_invalid + n_no_publisher + n_no_language + n_no_user = 0 THEN n_rows ELSE 0 END AS n_loaded
FROM judged
GROUP BY delivery
