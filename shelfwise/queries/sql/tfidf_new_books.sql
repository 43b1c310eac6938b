WITH words AS (
    SELECT isbn, unnest([
        word FOR word IN regexp_split_to_array(
            regexp_replace(lower(concat_ws(' ', title, array_to_string(subjects, ' '), synopsis)), '[^a-z\t-\r ]', '', 'g'), '[\t-\r ]'
        ) IF NOT list_contains(dropped, word)
    ]) AS term
    FROM (SELECT *, (SELECT dropped FROM stop_words) AS dropped FROM typed_books)
    WHERE regexp_matches(title, '[^\t-\r\x85\pZ]') AND regexp_matches(synopsis, '[^\t-\r\x85\pZ]')
)
SELECT isbn, term, sum(idf) / sqrt(sum(pow(sum(idf), 2)) OVER (PARTITION BY isbn)) AS weight
FROM words JOIN term_vocabulary USING (term)
WHERE idf > 0
GROUP BY isbn, term
