SELECT r.user_id, r.gender, r.age, r.occupation, r.zip_code, a.age_label, o.occupation_name
FROM raters r
LEFT JOIN age_brackets a ON a.age = r.age
LEFT JOIN occupation_codes o ON o.occupation = r.occupation
