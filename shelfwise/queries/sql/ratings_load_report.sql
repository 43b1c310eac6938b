SELECT file_name,
       count(*) FILTER (outcome <> 'malformed') AS staged_total,
       count(*) FILTER (outcome = 'inserted') AS inserted_total,
       staged_total - inserted_total AS skipped_total,
       count(*) FILTER (outcome = 'malformed') AS malformed_total
FROM rating_lines LEFT JOIN classify_rating_lines USING (line_id)
GROUP BY file_name
