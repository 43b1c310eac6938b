SELECT user_id, isbn, books.book_id, books.isbn13, book_rating
FROM ratings
LEFT JOIN books AS by13 ON by13.isbn13 = isbn
LEFT JOIN (SELECT isbn10, min(book_id) AS book_id FROM books GROUP BY isbn10) AS by10 ON by10.isbn10 = isbn
JOIN books ON books.book_id = coalesce(by13.book_id, by10.book_id)
