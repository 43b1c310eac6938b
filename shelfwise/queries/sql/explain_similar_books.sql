SELECT book_id, other_id, term,
       (row_number() OVER (PARTITION BY book_id, other_id ORDER BY round(contribution, 6) DESC, term))::INTEGER AS rank,
       contribution, contribution / cosine AS share
FROM (
    SELECT pairs.book_id, other_id, cosine, one.term, one.weight * other.weight AS contribution
    FROM similar_books AS pairs
    JOIN tfidf AS one USING (book_id)
    JOIN tfidf AS other ON other.book_id = other_id AND other.term = one.term
)
QUALIFY rank <= 3
