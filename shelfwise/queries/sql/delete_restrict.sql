SELECT *, max(n_links) OVER (PARTITION BY request) = 0 AS deleted
FROM (
    SELECT name_id, CASE kind WHEN 'author' THEN 'placeholder_authors' ELSE 'retired_subjects' END AS request, name,
           count(book_id) AS n_links
    FROM catalog_names LEFT JOIN book_links USING (kind, name_id)
    WHERE (kind = 'author' AND name IN ('Unknown', 'Anonymous', 'Various')) OR (kind = 'subject' AND detail = 'retired')
    GROUP BY ALL
)
