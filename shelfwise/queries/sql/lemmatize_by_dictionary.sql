WITH listed AS (
    SELECT lower(trim(word)) AS word, arg_min(lower(trim(lemma)), entry_id) AS lemma
    FROM lemma_dictionary
    WHERE regexp_full_match(trim(word), '[A-Za-z]+') AND regexp_full_match(trim(lemma), '[A-Za-z]+')
    GROUP BY 1
)
SELECT book_id, list(coalesce(lemma, word) ORDER BY place) AS lemmas, count(*) FILTER (lemma != word) AS n_changed
FROM (SELECT book_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM tokenize_books)
LEFT JOIN listed USING (word)
GROUP BY book_id
UNION ALL
SELECT book_id, tokens, 0 FROM tokenize_books WHERE len(tokens) = 0
