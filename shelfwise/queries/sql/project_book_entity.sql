SELECT key13 AS isbn13, isbn10, usable_title AS title, nullif(trim(title_long, ' '), '') AS title_long,
       usable_publisher AS publisher, code AS language_code,
       CASE WHEN pages > 0 THEN pages END AS pages,
       CASE WHEN msrp >= 0 THEN try_cast(round(msrp * 100) AS INTEGER) END AS msrp_cents,
       binding, edition, image AS image_url, synopsis, date_published,
       year(date_published)::SMALLINT AS pub_year, month(date_published)::SMALLINT AS pub_month
FROM winning_records
WHERE usable_title IS NOT NULL
