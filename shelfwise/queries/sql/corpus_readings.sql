-- The ratings of corpus books, with their score if they have one.
SELECT user_id, book_id, CASE WHEN book_rating BETWEEN 1 AND 10 THEN book_rating END AS score
FROM ratings JOIN (SELECT isbn, min(book_id) AS book_id FROM kept_books GROUP BY isbn) USING (isbn)
