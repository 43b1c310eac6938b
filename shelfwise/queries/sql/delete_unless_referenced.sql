SELECT *, max(n_references) OVER (PARTITION BY request) = 0 AS deleted
FROM (
    SELECT CASE name WHEN 'la' THEN 'latin' ELSE 'main_languages' END AS request, name_id AS row_id,
           (SELECT count(*) FROM books WHERE language_code = name) AS n_references
    FROM catalog_names WHERE kind = 'language' AND name IN ('la', 'en', 'fr')
    UNION ALL
    SELECT 'verlag_publishers', name_id, (SELECT count(*) FROM books WHERE publisher_id = name_id)
    FROM catalog_names WHERE kind = 'publisher' AND ends_with(name, 'Verlag')
    UNION ALL
    SELECT 'minors', user_id, (SELECT count(*) FROM ratings WHERE ratings.user_id = users.user_id)
    FROM users WHERE age < 16
    UNION ALL
    SELECT 'idle_users', user_id, 0 FROM users WHERE age IS NULL AND user_id NOT IN (SELECT user_id FROM ratings)
)
