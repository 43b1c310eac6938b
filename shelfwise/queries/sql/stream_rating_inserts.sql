SELECT user_id, isbn, book_rating, line_id
FROM cleaned_rating_lines SEMI JOIN users USING (user_id) ANTI JOIN ratings USING (user_id, isbn)
WHERE isbn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY landed_at, line_id) = 1
