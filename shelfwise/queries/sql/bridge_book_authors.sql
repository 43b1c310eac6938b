SELECT isbn13, name AS author, seq, 'Author' AS role FROM missing_name_links WHERE kind = 'author'
