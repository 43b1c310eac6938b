-- The cosine of every ordered pair of different books that share a term.
SELECT one.book_id, other.book_id AS other_id, sum(one.weight * other.weight) AS cosine
FROM tfidf AS one JOIN tfidf AS other USING (term)
WHERE one.book_id <> other.book_id
GROUP BY ALL
