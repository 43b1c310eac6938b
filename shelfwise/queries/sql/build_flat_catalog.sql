WITH kept AS (SELECT * FROM winning_records WHERE length(key13) <= 13 AND length(key10) <= 10),
rated AS (
    SELECT coalesce(by13.key13, by10.key13) AS key13, count(*) AS n_ratings, sum(book_rating)::BIGINT AS rating_sum
    FROM ratings
    JOIN users USING (user_id)
    LEFT JOIN kept AS by13 ON by13.key13 = ratings.isbn
    LEFT JOIN (SELECT key10, min(key13) AS key13 FROM kept GROUP BY key10) AS by10 ON by10.key10 = ratings.isbn
    GROUP BY 1
)
SELECT key10 AS isbn, key13 AS isbn13, title, title_long, authors, subjects, language, publisher,
       try_cast(pages AS SMALLINT) AS pages, try_cast(round(msrp, 2) AS DECIMAL(10, 2)) AS msrp,
       binding, edition, image, dimensions, related, synopsis, date_published_text, date_published,
       coalesce(n_ratings, 0) AS n_ratings, rating_sum
FROM kept LEFT JOIN rated USING (key13)
