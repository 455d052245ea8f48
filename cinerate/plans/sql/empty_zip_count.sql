SELECT count(*) FILTER (WHERE zip_code = '') AS n_empty FROM raters
