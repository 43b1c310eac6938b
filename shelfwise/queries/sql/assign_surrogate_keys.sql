SELECT isbn13, book_id, false AS is_new FROM books
UNION ALL
SELECT key13, (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY key13), true
FROM (SELECT key13 FROM keyed_records EXCEPT SELECT isbn13 FROM books)
