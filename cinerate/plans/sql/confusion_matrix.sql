-- with: stand_in
SELECT tn, fp, fn, tp FROM cells
