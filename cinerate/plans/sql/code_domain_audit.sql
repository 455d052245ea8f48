SELECT 'age' AS code_name, r.age AS code, count(*) AS n_raters,
       coalesce(bool_or(a.age IS NOT NULL), false) AS is_valid
FROM raters r LEFT JOIN age_brackets a ON a.age = r.age GROUP BY r.age
UNION ALL
SELECT 'occupation', r.occupation, count(*), coalesce(bool_or(o.occupation IS NOT NULL), false)
FROM raters r LEFT JOIN occupation_codes o ON o.occupation = r.occupation GROUP BY r.occupation
