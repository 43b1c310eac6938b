-- The languages that are recognised by name.
SELECT *
FROM (VALUES ('en', 'English'), ('fr', 'French'), ('ar', 'Arabic'), ('es', 'Spanish'),
             ('de', 'German'), ('it', 'Italian'), ('pt', 'Portuguese'), ('nl', 'Dutch')) AS known(code, name)
