-- The names in the records of a book that it is not linked to yet.
SELECT key13 AS isbn13, kind, name, min(place)::SMALLINT AS seq
FROM named_in_records AS named
WHERE key13 IN (SELECT isbn13 FROM migrated_keys)
  AND NOT EXISTS (
      SELECT 1
      FROM book_links JOIN books USING (book_id) JOIN catalog_names AS linked USING (kind, name_id)
      WHERE books.isbn13 = named.key13 AND linked.kind = named.kind AND linked.name = named.name
  )
GROUP BY ALL
