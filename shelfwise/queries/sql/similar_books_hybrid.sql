SELECT book_id, other_id,
       (row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, other_id))::INTEGER AS rank, cosine, score
FROM (
    SELECT pairs.*, 0.8 * cosine + 0.1 * coalesce(rating_minmax, 0) + 0.1 * coalesce(count_minmax, 0) AS score
    FROM book_cosines AS pairs JOIN scale_numeric AS figures ON figures.book_id = other_id
    WHERE round(cosine, 6) >= 0.1
)
QUALIFY rank <= 5
