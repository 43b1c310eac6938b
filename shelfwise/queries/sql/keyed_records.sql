-- The typed records that have an isbn13, with their trimmed keys, title and publisher.
SELECT *,
       trim(isbn13, ' ') AS key13,
       trim(isbn, ' ') AS key10,
       coalesce(nullif(trim(title, ' '), ''), nullif(trim(title_long, ' '), '')) AS usable_title,
       nullif(trim(publisher, ' '), '') AS usable_publisher,
       CASE WHEN regexp_full_match(language, '[A-Za-z]{2}') THEN lower(language)
            ELSE (SELECT code FROM language_names WHERE lower(name) = lower(trim(language, ' '))) END AS code
FROM typed_books
WHERE trim(isbn13, ' ') <> ''
