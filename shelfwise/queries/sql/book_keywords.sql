SELECT book_id, term, (row_number() OVER (PARTITION BY book_id ORDER BY round(weight, 6) DESC, term))::INTEGER AS rank, weight
FROM tfidf
QUALIFY rank <= 5
