SELECT line_id, user_id, isbn, book_rating,
       CASE WHEN malformed THEN 'malformed'
            WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM upsert_users) THEN 'unknown_user'
            WHEN isbn IS NULL THEN 'no_isbn'
            WHEN EXISTS (SELECT 1 FROM ratings WHERE user_id = lines.user_id AND isbn = lines.isbn) THEN 'stored'
            WHEN line_id > min(line_id) OVER (PARTITION BY user_id, isbn) THEN 'repeat'
            ELSE 'inserted' END AS outcome
FROM cleaned_rating_lines AS lines
