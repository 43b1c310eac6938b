SELECT key13 AS isbn13, entry.rel_type AS rel_type, entry.rel_value AS rel_value
FROM (SELECT key13, isbn, unnest(related) AS entry, generate_subscripts(related, 1) AS place FROM keyed_records) AS listed
WHERE entry.rel_type IS NOT NULL
  AND key13 IN (SELECT isbn13 FROM migrated_keys)
  AND NOT EXISTS (
      SELECT 1
      FROM book_links JOIN books USING (book_id)
      WHERE kind = 'related' AND books.isbn13 = listed.key13 AND book_links.rel_type = listed.entry.rel_type
  )
QUALIFY row_number() OVER (PARTITION BY key13, entry.rel_type ORDER BY isbn, place) = 1
