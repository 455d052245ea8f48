-- with: features
SELECT user_id, movie_id, rating, ts, gender, age, occupation, zip_code, title, genres FROM features
