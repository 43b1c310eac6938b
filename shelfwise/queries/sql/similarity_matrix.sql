WITH chosen AS (
    SELECT list(book_id) AS ids FROM (SELECT book_id FROM kept_books ORDER BY n_ratings DESC NULLS LAST, book_id LIMIT 50)
)
SELECT row_id, col_id, coalesce(sum(one.weight * other.weight), 0) AS cosine
FROM (SELECT row_id, unnest(ids) AS col_id FROM (SELECT unnest(ids) AS row_id, ids FROM chosen))
LEFT JOIN tfidf AS one ON one.book_id = row_id
LEFT JOIN tfidf AS other ON other.book_id = col_id AND other.term = one.term
GROUP BY ALL
