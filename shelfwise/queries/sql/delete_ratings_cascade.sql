SELECT user_id, isbn, isbn13, book_rating
FROM rekey_ratings_isbn13 JOIN users USING (user_id) JOIN books USING (book_id, isbn13)
WHERE (age < 16) IS NOT TRUE AND (pub_year < 1980) IS NOT TRUE
