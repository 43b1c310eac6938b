SELECT user_id, isbn,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(affinity, 6) DESC, isbn))::INTEGER AS rank, affinity, n_sources
FROM (
    SELECT user_id, other_isbn AS isbn, sum(score * cosine) AS affinity, count(*) AS n_sources
    FROM scores JOIN rating_neighbors_books USING (isbn)
    GROUP BY user_id, other_isbn
)
ANTI JOIN ratings USING (user_id, isbn)
QUALIFY rank <= 5
