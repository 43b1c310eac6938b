WITH trials AS (
    SELECT user_id, first(book_id ORDER BY score DESC, book_id DESC) AS book_id, count(*) - 1 AS n_scores
    FROM corpus_readings
    WHERE score IS NOT NULL
    GROUP BY user_id
    HAVING count(*) > 1
), remaining AS (
    SELECT * FROM corpus_readings SEMI JOIN trials USING (user_id) ANTI JOIN trials AS hidden USING (user_id, book_id)
), profiles AS (
    SELECT user_id, term, sum(score * weight) / sqrt(sum(pow(sum(score * weight), 2)) OVER (PARTITION BY user_id)) AS taste
    FROM remaining JOIN tfidf USING (book_id)
    WHERE score IS NOT NULL
    GROUP BY user_id, term
), candidates AS (
    SELECT *
    FROM (SELECT user_id, book_id, sum(taste * weight) AS cosine FROM profiles JOIN tfidf USING (term) GROUP BY ALL)
    ANTI JOIN remaining USING (user_id, book_id)
    WHERE round(cosine, 6) > 0
), recommended AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY round(cosine, 6) DESC, book_id))::INTEGER AS rank
    FROM candidates
    QUALIFY rank <= 5
)
SELECT user_id, book_id AS hidden_book_id, n_scores, rank AS hit_rank
FROM trials LEFT JOIN recommended USING (user_id, book_id)
