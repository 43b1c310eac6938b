-- The best whole record of each isbn13.
SELECT *,
       count(*) OVER (PARTITION BY key13) AS n_records,
       CASE WHEN count(*) OVER (PARTITION BY key10) = 1 THEN key10 END AS isbn10
FROM keyed_records
QUALIFY row_number() OVER (
    PARTITION BY key13
    ORDER BY usable_title IS NULL, usable_publisher IS NULL, date_published IS NULL, length(usable_title) DESC, isbn
) = 1
