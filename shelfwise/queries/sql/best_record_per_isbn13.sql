SELECT key13 AS isbn13, isbn, isbn10, usable_title AS title, usable_publisher AS publisher, date_published, n_records
FROM winning_records
