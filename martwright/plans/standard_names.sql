-- Short country spellings and their standard names.
SELECT * FROM (VALUES
    ('UK', 'United Kingdom'), ('USA', 'United States'), ('Ireland', 'Republic of Ireland')
) names(short_name, standard_name)
