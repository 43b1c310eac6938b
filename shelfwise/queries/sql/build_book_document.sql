SELECT book_id, concat_ws(' ', title, tags, synopsis) AS text, coalesce(n_subjects, 0) AS n_subjects
FROM books
LEFT JOIN (
    SELECT book_id, string_agg(DISTINCT name, ' ' ORDER BY name) AS tags, count(DISTINCT name) AS n_subjects
    FROM book_links JOIN catalog_names USING (kind, name_id)
    WHERE kind = 'subject'
    GROUP BY book_id
) USING (book_id)
WHERE regexp_matches(title, '[^\t-\r\x85\pZ]') AND regexp_matches(synopsis, '[^\t-\r\x85\pZ]')
