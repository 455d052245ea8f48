"""Release files and judged recommendations against plain Python versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinerate.operators import recommend, release
from cinerate.plans.inputs import joined, table


def plain_line(*values) -> str:
    fields = []
    for value in values:
        text = "" if value is None else str(value)
        if isinstance(value, str):
            text = text.replace("\r", " ").replace("\n", " ")
            if "::" in text or '"' in text or text.endswith(":"):
                text = '"' + text.replace('"', '""') + '"'
        fields.append(text)
    return "::".join(fields)


def test_awkward_text_is_released(spark, tmp_path):
    titles = ['a::b', 'say "hi"', '"', 'ends:', ':starts', 'two\r\nlines', '', None, ' spaces ', '""', 'x' * 50_000, "﻿"]
    movies = spark.createDataFrame([(n, t, "Drama:") for n, t in enumerate(titles)], "movie_id long, title string, genres string")
    users = spark.createDataFrame([(7, "", None, None, ""), (9, None, None, 0, None)],
                                  "user_id long, gender string, age int, occupation int, zip_code string")
    ratings = spark.createDataFrame([(u, m, 3, 5) for u in (7, 9) for m in (0, 1)] + [(9, 2, 4, None)],
                                    "user_id long, movie_id long, rating int, ts long")
    tables = release.release_tables(ratings, users, movies, at_least=2)
    release.publish(tables, str(tmp_path))
    lines = {name: sorted(r.line for r in release.read_lines(spark, str(tmp_path), name).collect()) for name in tables}
    assert lines["users.dat"] == ["1::::::0::"] and lines["ratings.dat"] == ["1::0::3::5", "1::1::3::5"]
    assert lines["movies.dat"] == sorted(plain_line(n, t, "Drama:") for n, t in enumerate(titles))


def test_personal_lists_match_scoring_every_pair(spark):
    rows = [(u, m, 1 + (u * m + m) % 5) for u in range(12) for m in range(60) if (u * 7 + m * m) % (u + 2) == 0 or m == u]
    genres = {m: ["Drama", "Comedy|Drama", "War", None][m % 4] for m in range(70)}
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    movies = spark.createDataFrame(list(genres.items()), "movie_id long, genres string")
    model = recommend.fit_stars(ratings)
    user, movie = (dict(map(tuple, side.collect())) for side in (model.users, model.movies))
    rest, seen = defaultdict(list), defaultdict(set)
    for u, m, stars in rows:
        seen[u].add(m)
        rest[u, m % 4].append(stars - model.mean - user[u] - movie[m])
    taste = {key: sum(values) / (len(values) + recommend.TASTE_PRIOR) for key, values in rest.items()}
    got = defaultdict(dict)
    for r in recommend.recommend_by_taste(ratings, movies, spark.range(0, 11).toDF("user_id")).collect():
        got[r.user_id][r["rank"]] = (r.movie_id, r.predicted_rating)
    assert set(got) == set(range(11))
    for u, ranked in got.items():
        stars = {m: model.mean + user[u] + movie[m] + taste.get((u, m % 4), 0) for m in movie.keys() - seen[u]}
        best = sorted(stars.values(), reverse=True)[:10]
        assert sorted(ranked) == list(range(1, len(best) + 1)) and len({m for m, _ in ranked.values()}) == len(best)
        for n, expected in enumerate(best, start=1):
            assert ranked[n][1] == pytest.approx(expected, abs=1e-5) == stars[ranked[n][0]]


def test_only_the_top_of_each_shelf_is_searched(spark):
    ranked = spark.range(1000).select(F.col("id").alias("movie_id"), (F.col("id") % 2).cast("int").alias("shelf"),
                                      (F.col("id") % 2 * 500 + F.floor(F.col("id") / 2) + 1).alias("place"))
    seen = spark.createDataFrame([(1, 0), (1, 2), (1, 999), (2, 4)], "user_id long, movie_id long")
    top = recommend.first_places(ranked, seen, k=4).collect()
    assert sorted((r.shelf, r.depth, r.movie_id) for r in top) == [(s, d, 2 * d + s) for s in (0, 1) for d in range(7)]
