WITH words AS (
    SELECT book_id, unnest([
        word FOR word IN regexp_split_to_array(
            regexp_replace(lower(text), '[^a-z\t-\r ]', '', 'g'), '[\t-\r ]'
        ) IF NOT list_contains(dropped, word)
    ]) AS term
    FROM (SELECT *, (SELECT dropped FROM stop_words) AS dropped FROM build_book_document)
), counted AS (
    SELECT book_id, term,
           count(*) * ln((SELECT count(*) + 1 FROM build_book_document) / (count(*) OVER (PARTITION BY term) + 1)) AS raw
    FROM words
    GROUP BY book_id, term
), weights AS (
    SELECT book_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY book_id)) AS weight FROM counted WHERE raw > 0
), pairs AS (
    SELECT one.book_id, other.book_id AS other_id, sum(one.weight * other.weight) AS cosine
    FROM weights AS one JOIN weights AS other USING (term)
    WHERE one.book_id <> other.book_id
    GROUP BY ALL
)
SELECT pairs.book_id, other_id, isbn13 AS other_isbn13,
       (row_number() OVER (PARTITION BY pairs.book_id ORDER BY round(cosine, 6) DESC, other_id))::INTEGER AS rank, cosine
FROM pairs JOIN books ON books.book_id = other_id
WHERE round(cosine, 6) > 0
QUALIFY rank <= 5
