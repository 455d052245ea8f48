-- with: features
SELECT user_id, movie_id, rating, ts, gender, age, occupation, zip_code, title, genres,
       high_rating, user_avg_rating, movie_avg_rating, movie_popularity, user_rating_count,
       gender_encoded, num_genres, release_year, movie_age
FROM features
