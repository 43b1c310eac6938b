WITH upserted AS (
    SELECT fresh.* EXCLUDE (isbn10), kept.book_id AS stored_book_id,
           CASE WHEN kept.book_id IS NOT NULL THEN kept.isbn10
                WHEN NOT EXISTS (SELECT 1 FROM books WHERE books.isbn10 = fresh.isbn10) THEN fresh.isbn10 END AS isbn10,
           kept.height_mm, kept.width_mm, kept.thickness_mm, kept.weight_g
    FROM project_book_entity AS fresh LEFT JOIN books AS kept USING (isbn13)
    UNION ALL BY NAME
    SELECT books.* EXCLUDE (book_id), book_id AS stored_book_id, name AS publisher
    FROM books LEFT JOIN catalog_names ON kind = 'publisher' AND name_id = publisher_id
    WHERE isbn13 NOT IN (SELECT isbn13 FROM project_book_entity)
), counted AS (
    SELECT isbn13, count(*) FILTER (kind = 'author') AS n_authors, count(*) FILTER (kind = 'subject') AS n_subjects,
           count(*) FILTER (kind = 'related') AS n_related
    FROM (
        SELECT isbn13, kind FROM book_links JOIN books USING (book_id)
        UNION ALL SELECT isbn13, kind FROM missing_name_links
        UNION ALL SELECT isbn13, 'related' FROM bridge_related_ids
    )
    GROUP BY isbn13
)
SELECT isbn13,
       coalesce(stored_book_id, (SELECT coalesce(max(book_id), 0) FROM books FULL JOIN book_links USING (book_id))
                                + row_number() OVER (PARTITION BY stored_book_id ORDER BY isbn13)) AS book_id,
       stored_book_id, isbn10, title, title_long, publisher, language_code, pages, msrp_cents, msrp_currency, binding,
       edition, image_url, synopsis, date_published, pub_year, pub_month, height_mm, width_mm, thickness_mm, weight_g,
       coalesce(n_authors, 0) AS n_authors, coalesce(n_subjects, 0) AS n_subjects, coalesce(n_related, 0) AS n_related
FROM upserted LEFT JOIN counted USING (isbn13)
