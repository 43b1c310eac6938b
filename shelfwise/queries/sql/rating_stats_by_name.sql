SELECT name_id, kind, name,
       count(DISTINCT book_id) AS n_books,
       count(DISTINCT user_id) AS n_readers,
       count(*) FILTER (book_rating BETWEEN 1 AND 10) AS n_scores,
       avg(book_rating) FILTER (book_rating BETWEEN 1 AND 10) AS mean_score
FROM catalog_names
LEFT JOIN (
    SELECT book_id, 'publisher' AS kind, publisher_id AS name_id FROM books
    UNION SELECT book_id, kind, name_id FROM book_links JOIN books USING (book_id) WHERE kind IN ('author', 'subject')
) USING (kind, name_id)
LEFT JOIN rekey_ratings_isbn13 USING (book_id)
WHERE kind IN ('publisher', 'author', 'subject')
GROUP BY ALL
