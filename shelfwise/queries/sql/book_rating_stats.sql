SELECT book_id,
       count(DISTINCT user_id) AS n_readers,
       count(*) FILTER (book_rating BETWEEN 1 AND 10) AS n_scores,
       avg(book_rating) FILTER (book_rating BETWEEN 1 AND 10) AS mean_score
FROM books LEFT JOIN rekey_ratings_isbn13 USING (book_id)
GROUP BY book_id
