SELECT loaded.*, location, age
FROM (
    SELECT user_id, isbn, book_rating, line_id FROM classify_rating_lines WHERE outcome = 'inserted'
    UNION ALL SELECT *, NULL FROM ratings
) AS loaded
LEFT JOIN upsert_users USING (user_id)
