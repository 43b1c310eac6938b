WITH flat AS (
    SELECT key13, key10, coalesce(date_published < DATE '1980-01-01', false) AS withdrawn
    FROM winning_records
    WHERE length(key13) <= 13 AND length(key10) <= 10
), ratings_left AS (
    SELECT * FROM ratings WHERE user_id NOT IN (SELECT user_id FROM users WHERE age < 16)
), flat_ratings_left AS (
    SELECT user_id, coalesce(by13.key13, by10.key13) AS book
    FROM ratings_left
    JOIN users USING (user_id)
    LEFT JOIN flat AS by13 ON by13.key13 = isbn
    LEFT JOIN (SELECT key10, min(key13) AS key13 FROM flat GROUP BY key10) AS by10 ON by10.key10 = isbn
    WHERE book IN (SELECT key13 FROM flat WHERE NOT withdrawn)
)
SELECT kind, row_key, bool_or(place = 'own') AS is_stored,
       CASE kind WHEN 'user' THEN count(*) FILTER (place = 'ratings') END AS n_ratings,
       count(*) FILTER (place = 'flat') AS n_flat_ratings
FROM (
    SELECT 'user' AS kind, user_id::VARCHAR AS row_key, 'own' AS place FROM users WHERE coalesce(age >= 16, true)
    UNION ALL SELECT 'user', user_id::VARCHAR, 'ratings' FROM ratings_left
    UNION ALL SELECT 'user', user_id::VARCHAR, 'flat' FROM flat_ratings_left
    UNION ALL SELECT 'book', key13, 'own' FROM flat WHERE NOT withdrawn
    UNION ALL SELECT 'book', book, 'flat' FROM flat_ratings_left
)
GROUP BY kind, row_key
