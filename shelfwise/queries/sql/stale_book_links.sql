WITH recorded AS (SELECT book_id, isbn13 FROM books WHERE isbn13 IN (SELECT key13 FROM keyed_records))
SELECT book_id, kind, linked.name AS label
FROM book_links JOIN recorded USING (book_id) JOIN catalog_names AS linked USING (kind, name_id)
WHERE kind IN ('author', 'subject')
  AND NOT EXISTS (
      SELECT 1 FROM named_in_records AS named
      WHERE named.key13 = recorded.isbn13 AND named.kind = linked.kind AND named.name = linked.name
  )
UNION
SELECT book_id, kind, rel_type
FROM book_links JOIN recorded USING (book_id)
WHERE kind = 'related' AND rel_type IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM (SELECT key13, unnest(related) AS entry FROM keyed_records)
      WHERE key13 = recorded.isbn13 AND entry.rel_type = book_links.rel_type
        AND entry.rel_value IS NOT DISTINCT FROM book_links.rel_value
  )
