SELECT book_id, other_id,
       (row_number() OVER (PARTITION BY book_id ORDER BY round(cosine, 6) DESC, other_id))::INTEGER AS rank, cosine
FROM book_cosines
WHERE round(cosine, 6) > 0
QUALIFY rank <= 5
