SELECT isbn, count(*) AS n_readers, count(line_id) AS n_added,
       count(*) FILTER (book_rating BETWEEN 1 AND 10) AS n_scores,
       avg(book_rating) FILTER (book_rating BETWEEN 1 AND 10) AS mean_score
FROM (SELECT * FROM stream_rating_inserts UNION ALL SELECT *, NULL FROM ratings)
GROUP BY isbn
