SELECT isbn13, name AS subject FROM missing_name_links WHERE kind = 'subject'
