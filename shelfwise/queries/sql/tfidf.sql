SELECT book_id, term, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY book_id)) AS weight
FROM corpus_term_counts JOIN term_vocabulary USING (term)
WHERE idf > 0
