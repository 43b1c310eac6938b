SELECT book_id, isbn, title, author, n_copies FROM kept_books
