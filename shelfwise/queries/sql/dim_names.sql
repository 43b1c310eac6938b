WITH taken AS (
    SELECT name_id FROM catalog_names UNION ALL SELECT name_id FROM book_links UNION ALL SELECT publisher_id FROM books
)
SELECT kind, name,
       coalesce(kept.name_id, (SELECT coalesce(max(name_id), 0) FROM taken)
                              + row_number() OVER (PARTITION BY kept.name_id ORDER BY kind, name)) AS name_id,
       kept.name_id AS stored_name_id,
       coalesce(used.n_records, 0) AS n_records
FROM (SELECT * FROM catalog_names WHERE kind IN ('publisher', 'author', 'subject')) AS kept
FULL JOIN (SELECT kind, name, count(DISTINCT isbn) AS n_records FROM named_in_records GROUP BY ALL) AS used
    USING (kind, name)
