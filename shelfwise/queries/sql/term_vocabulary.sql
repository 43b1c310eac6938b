SELECT term, count(*) AS df, sum(tf)::BIGINT AS n_occurrences, ln((SELECT count(*) + 1 FROM kept_books) / (count(*) + 1)) AS idf
FROM corpus_term_counts
GROUP BY term
