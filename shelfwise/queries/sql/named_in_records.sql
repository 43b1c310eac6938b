-- Every publisher, author and subject that a typed record names, with its place in the list.
SELECT isbn, trim(isbn13, ' ') AS key13, kind, trim(entry, ' ') AS name, place
FROM (
    SELECT isbn, isbn13, 'publisher' AS kind, publisher AS entry, 1 AS place FROM keyed_records
    UNION ALL SELECT isbn, isbn13, 'author', unnest(authors), generate_subscripts(authors, 1) FROM typed_books
    UNION ALL SELECT isbn, isbn13, 'subject', unnest(subjects), generate_subscripts(subjects, 1) FROM typed_books
)
WHERE trim(entry, ' ') <> ''
