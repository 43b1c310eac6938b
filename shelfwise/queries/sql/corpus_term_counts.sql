-- How often each term occurs in each book.
SELECT book_id, term, count(*) AS tf FROM (SELECT book_id, unnest(tokens) AS term FROM tokenize_books) GROUP BY ALL
