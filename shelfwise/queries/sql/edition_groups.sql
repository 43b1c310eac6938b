WITH RECURSIVE cited AS (
    SELECT book_links.book_id AS one, holders.book_id AS other
    FROM book_links
    JOIN books USING (book_id)
    JOIN (SELECT book_id, unnest([isbn13, isbn10]) AS number FROM books) AS holders ON holders.number = rel_value
    WHERE kind = 'related'
), reached(book_id, other) AS (
    SELECT book_id, book_id FROM books
    UNION
    SELECT book_id, edges.other
    FROM reached JOIN (SELECT one, other FROM cited UNION SELECT other, one FROM cited) AS edges ON edges.one = reached.other
)
SELECT book_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY book_id
