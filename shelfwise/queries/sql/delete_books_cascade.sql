SELECT book_id, count(isbn13) > 0 AS in_books, count(*) FILTER (kind = 'author') AS n_authors,
       count(*) FILTER (kind = 'subject') AS n_subjects, count(*) FILTER (kind = 'related') AS n_related
FROM books FULL JOIN book_links USING (book_id)
WHERE (pub_year < 1980) IS NOT TRUE
GROUP BY book_id
