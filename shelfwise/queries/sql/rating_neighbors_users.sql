WITH patterns AS (SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY user_id)) AS weight FROM scores)
SELECT user_id, other_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(cosine, 6) DESC, other_id))::INTEGER AS rank, cosine, n_common
FROM (
    SELECT one.user_id, other.user_id AS other_id, sum(one.weight * other.weight) AS cosine, count(*) AS n_common
    FROM patterns AS one JOIN patterns AS other USING (isbn)
    WHERE one.user_id <> other.user_id
    GROUP BY ALL
)
QUALIFY rank <= 5
