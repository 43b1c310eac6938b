-- The data lines of the rating feed with a cleaned ISBN and rating.
SELECT *, substr(trim(field2, ' '), 1, 45) AS isbn,
       try_cast(regexp_extract(regexp_replace(field3, '[^0-9-]', '', 'g'), '^-?[0-9]+$') AS SMALLINT) AS book_rating
FROM staged_lines
WHERE feed = 'ratings'
