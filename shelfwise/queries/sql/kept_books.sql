-- The complete corpus entries, the first of each set of duplicates.
SELECT *, count(*) OVER (PARTITION BY title, description) AS n_copies
FROM book_corpus
WHERE regexp_matches(title, '[^\t-\r\x85\pZ]') AND regexp_matches(description, '[^\t-\r\x85\pZ]')
QUALIFY book_id = min(book_id) OVER (PARTITION BY title, description)
