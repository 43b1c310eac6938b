SELECT book_id,
    [
        word FOR word IN regexp_split_to_array(
            regexp_replace(lower(concat_ws(' ', title, array_to_string(tags, ' '), description)), '[^a-z\t-\r ]', '', 'g'), '[\t-\r ]'
        ) IF NOT list_contains(dropped, word)
    ] AS tokens
FROM (SELECT *, (SELECT dropped FROM stop_words) AS dropped FROM kept_books)
