-- The isbn13 of every book after the migration.
SELECT isbn13 FROM books UNION SELECT isbn13 FROM project_book_entity
