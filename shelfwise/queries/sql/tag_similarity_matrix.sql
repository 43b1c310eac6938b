WITH tagged AS (
    SELECT DISTINCT * FROM (SELECT book_id, unnest(tags) AS tag FROM kept_books) WHERE tag <> ''
), chosen AS (
    SELECT list({'tag': tag, 'ids': ids}) AS top_tags
    FROM (SELECT tag, list(book_id) AS ids FROM tagged GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 20)
), grid AS (
    SELECT one.tag AS row_tag, other.tag AS col_tag,
           len(one.ids) * len(other.ids) - len(list_intersect(one.ids, other.ids)) AS n_pairs
    FROM (SELECT one, unnest(top_tags) AS other FROM (SELECT unnest(top_tags) AS one, top_tags FROM chosen))
), sums AS (
    SELECT one.tag AS row_tag, other.tag AS col_tag, sum(cosine) AS total
    FROM book_cosines JOIN tagged AS one USING (book_id) JOIN tagged AS other ON other.book_id = other_id
    GROUP BY ALL
)
SELECT row_tag, col_tag, n_pairs, round(coalesce(total, 0) / nullif(n_pairs, 0), 6) AS mean_cosine
FROM grid LEFT JOIN sums USING (row_tag, col_tag)
