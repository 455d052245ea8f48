-- with: stand_in
SELECT label, prediction, count(*) AS n_rows FROM predicted GROUP BY label, prediction
