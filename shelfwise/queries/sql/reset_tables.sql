SELECT *, CASE WHEN table_group = 'csv' THEN 0 ELSE rows_before END AS rows_after
FROM (
    SELECT 'raw_books' AS table_name, 'json' AS table_group, count(*) AS rows_before FROM raw_books
    UNION ALL SELECT 'typed_books', 'json', count(*) FROM typed_books
    UNION ALL SELECT 'books', 'catalog', count(*) FROM books
    UNION ALL SELECT 'languages', 'catalog', count(*) FROM catalog_names WHERE kind = 'language'
    UNION ALL SELECT 'publishers', 'catalog', count(*) FROM catalog_names WHERE kind = 'publisher'
    UNION ALL SELECT 'authors', 'catalog', count(*) FROM catalog_names WHERE kind = 'author'
    UNION ALL SELECT 'subjects', 'catalog', count(*) FROM catalog_names WHERE kind = 'subject'
    UNION ALL SELECT 'book_authors', 'catalog', count(*) FROM book_links WHERE kind = 'author'
    UNION ALL SELECT 'book_subjects', 'catalog', count(*) FROM book_links WHERE kind = 'subject'
    UNION ALL SELECT 'book_related_ids', 'catalog', count(*) FROM book_links WHERE kind = 'related'
    UNION ALL SELECT 'users', 'csv', count(*) FROM users
    UNION ALL SELECT 'ratings', 'csv', count(*) FROM ratings
)
