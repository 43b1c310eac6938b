SELECT book_id, isbn13, title, publishers.name AS publisher, languages.detail AS language,
       coalesce(authors, []) AS authors, coalesce(subjects, []) AS subjects
FROM books
LEFT JOIN catalog_names AS publishers ON publishers.kind = 'publisher' AND publishers.name_id = publisher_id
LEFT JOIN catalog_names AS languages ON languages.kind = 'language' AND languages.name = language_code
LEFT JOIN (
    SELECT book_id,
           list(name ORDER BY seq NULLS LAST, name) FILTER (kind = 'author') AS authors,
           list(name ORDER BY name) FILTER (kind = 'subject') AS subjects
    FROM book_links JOIN catalog_names USING (kind, name_id)
    GROUP BY book_id
) USING (book_id)
