WITH children(reference, missing_value) AS (
    SELECT 'book_publisher', publisher_id::VARCHAR FROM books
    UNION ALL SELECT 'book_language', language_code FROM books
    UNION ALL SELECT 'link_book', book_id::VARCHAR FROM book_links
    UNION ALL SELECT 'link_' || kind, name_id::VARCHAR FROM book_links WHERE kind IN ('author', 'subject')
    UNION ALL SELECT 'rating_user', user_id::VARCHAR FROM ratings
    UNION ALL SELECT 'rating_book', isbn FROM ratings
), parents(reference, missing_value) AS (
    SELECT 'book_publisher', name_id::VARCHAR FROM catalog_names WHERE kind = 'publisher'
    UNION ALL SELECT 'book_language', name FROM catalog_names WHERE kind = 'language'
    UNION ALL SELECT 'link_book', book_id::VARCHAR FROM books
    UNION ALL SELECT 'link_' || kind, name_id::VARCHAR FROM catalog_names WHERE kind IN ('author', 'subject')
    UNION ALL SELECT 'rating_user', user_id::VARCHAR FROM users
    UNION ALL SELECT 'rating_book', unnest([isbn13, isbn10]) FROM books
)
SELECT reference, missing_value, count(*) AS n_rows
FROM children ANTI JOIN parents USING (reference, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
