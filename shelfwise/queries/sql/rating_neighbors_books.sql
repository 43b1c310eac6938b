WITH patterns AS (SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY isbn)) AS weight FROM scores)
SELECT isbn, other_isbn,
       (row_number() OVER (PARTITION BY isbn ORDER BY round(cosine, 6) DESC, other_isbn))::INTEGER AS rank, cosine, n_common
FROM (
    SELECT one.isbn, other.isbn AS other_isbn, sum(one.weight * other.weight) AS cosine, count(*) AS n_common
    FROM patterns AS one JOIN patterns AS other USING (user_id)
    WHERE one.isbn <> other.isbn
    GROUP BY ALL
)
QUALIFY rank <= 5
