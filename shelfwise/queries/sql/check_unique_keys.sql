SELECT key_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'typed_isbn13' AS key_name, trim(isbn13, ' ') AS key_value FROM typed_books
    UNION ALL SELECT 'typed_isbn', trim(isbn, ' ') FROM typed_books
    UNION ALL SELECT 'book_isbn10', isbn10 FROM books
    UNION ALL SELECT 'staged_user_id', user_id::VARCHAR FROM staged_lines WHERE feed = 'users'
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
