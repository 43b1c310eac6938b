SELECT book_id,
       coalesce((rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0), 0 * rating) AS rating_minmax,
       coalesce((rating - avg(rating) OVER ()) / nullif(stddev_samp(rating) OVER (), 0), 0 * rating) AS rating_z,
       coalesce((n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0), 0 * n) AS count_minmax,
       coalesce((n - avg(n) OVER ()) / nullif(stddev_samp(n) OVER (), 0), 0 * n) AS count_z
FROM (SELECT book_id, CASE WHEN isfinite(avg_rating) THEN avg_rating END AS rating, n_ratings::DOUBLE AS n FROM kept_books)
