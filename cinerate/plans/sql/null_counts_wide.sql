SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id,
       count(*) FILTER (WHERE gender IS NULL) AS gender,
       count(*) FILTER (WHERE age IS NULL) AS age,
       count(*) FILTER (WHERE occupation IS NULL) AS occupation,
       count(*) FILTER (WHERE zip_code IS NULL) AS zip_code
FROM raters
