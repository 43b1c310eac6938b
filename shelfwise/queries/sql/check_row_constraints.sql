SELECT 'typed_books' AS table_name, isbn AS row_key, 'isbn' AS rule FROM typed_books WHERE length(trim(isbn, ' ')) > 10
UNION ALL SELECT 'typed_books', isbn, 'isbn13' FROM typed_books
    WHERE isbn13 IS NULL OR length(trim(isbn13, ' ')) NOT BETWEEN 1 AND 13
UNION ALL SELECT 'typed_books', isbn, 'title' FROM typed_books WHERE trim(concat(title, title_long), ' ') = ''
UNION ALL SELECT 'typed_books', isbn, 'pages' FROM typed_books WHERE pages < 1 OR pages > 32767
UNION ALL SELECT 'typed_books', isbn, 'msrp' FROM typed_books WHERE msrp < 0 OR msrp > 99999999.99
UNION ALL SELECT 'books', book_id::VARCHAR, 'pages' FROM books WHERE pages < 1
UNION ALL SELECT 'books', book_id::VARCHAR, 'msrp_cents' FROM books WHERE msrp_cents < 0
UNION ALL SELECT 'books', book_id::VARCHAR, 'pub_month' FROM books WHERE pub_month < 1 OR pub_month > 12
UNION ALL SELECT 'catalog_names', name_id::VARCHAR, 'name' FROM catalog_names
    WHERE (kind IN ('publisher', 'subject') AND length(name) > 50) OR (kind = 'author' AND length(name) > 100)
UNION ALL SELECT 'users', user_id::VARCHAR, 'location' FROM users WHERE length(location) > 250
