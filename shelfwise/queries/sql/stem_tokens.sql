SELECT book_id, stems, len([place FOR place IN range(1, len(tokens) + 1) IF stems[place] <> tokens[place]]) AS n_changed
FROM (
    SELECT *, [
        CASE WHEN length(word) <= 3 THEN word
             WHEN word LIKE '%ies' AND word NOT LIKE '%aies' AND word NOT LIKE '%eies' THEN word[:-4] || 'y'
             WHEN regexp_matches(word, '(us|ss|aes|ees|oes)$') THEN word
             WHEN word LIKE '%s' THEN word[:-2]
             ELSE word END
        FOR word IN tokens
    ] AS stems
    FROM tokenize_books
)
