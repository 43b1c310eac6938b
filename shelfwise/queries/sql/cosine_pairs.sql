SELECT book_id AS id_a, other_id AS id_b, cosine FROM book_cosines WHERE book_id < other_id AND round(cosine, 6) >= 0.5
