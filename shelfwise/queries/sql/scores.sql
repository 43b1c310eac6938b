-- The ratings that are scores.
SELECT user_id, isbn, book_rating::DOUBLE AS score FROM ratings WHERE book_rating BETWEEN 1 AND 10
