SELECT 'all_subjects' AS search, isbn, title FROM typed_books WHERE list_has_all(subjects, ['Fiction', 'Mystery'])
UNION ALL SELECT 'any_subject', isbn, title FROM typed_books WHERE list_has_any(subjects, ['Poetry', 'Travel'])
UNION ALL SELECT 'any_author', isbn, title FROM typed_books WHERE list_has_any(authors, ['Anonymous', 'Various'])
