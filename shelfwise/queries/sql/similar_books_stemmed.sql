WITH stem_counts AS (
    SELECT book_id, stem, count(*) AS tf FROM (SELECT book_id, unnest(stems) AS stem FROM stem_tokens) GROUP BY ALL
), raw_stem_weights AS (
    SELECT book_id, stem,
        tf * ln(((SELECT count(*) FROM stem_tokens) + 1) / (count(*) OVER (PARTITION BY stem) + 1)) AS raw
    FROM stem_counts
), stem_weights AS (
    SELECT book_id, stem, raw / sqrt(sum(raw * raw) OVER (PARTITION BY book_id)) AS weight
    FROM raw_stem_weights WHERE raw > 0
), stem_cosines AS (
    SELECT one.book_id, other.book_id AS other_id, sum(one.weight * other.weight) AS cosine
    FROM stem_weights AS one JOIN stem_weights AS other USING (stem)
    WHERE one.book_id <> other.book_id
    GROUP BY ALL
)
SELECT book_id, other_id,
    row_number() OVER (PARTITION BY book_id ORDER BY round(cosine, 6) DESC, other_id)::int AS rank, cosine
FROM stem_cosines WHERE round(cosine, 6) > 0 QUALIFY rank <= 5
