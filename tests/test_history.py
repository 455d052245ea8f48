"""Queries that follow ratings through time, and near-equal titles, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from cinerate.operators import titles
from cinerate.plans.inputs import joined, table

RATINGS = "user_id long, movie_id long, rating int, ts long"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_text(title: str) -> str:
    text = title.lower()
    for sign in "\t\r\n":
        text = text.replace(sign, " ")
    text = " ".join(part for part in text.split(" ") if part)
    name, rest = text.split(" (", 1)[0], text[len(text.split(" (", 1)[0]):]
    for article in ("the", "an", "a"):
        if name.endswith(f", {article}"):
            return f"{article} {name[:-len(article) - 2]}{rest}"
    return text


def plain_pairs(all_titles: set[str], distance: int) -> Counter:
    texts = [(t, plain_text(t)) for t in sorted(all_titles, key=str.encode) if plain_text(t)]
    return Counter((a, b, edits(x, y)) for i, (a, x) in enumerate(texts) for b, y in texts[i + 1:]
                   if abs(len(x) - len(y)) <= distance and edits(x, y) <= distance)


def test_near_equal_titles(spark):
    pick = random.Random(2)
    words = ["the", "lake", "été", "go", "a", "river", "night of", "x", "aaaaaaa", "漢字", "𝄞"]
    made = {"Lake, The (1999)", "the  lake (1999)", "The Lake (1998)", "", " ", "a", "b", "ab", "abcd", "cd", ", the", "It", "aaaaaaaaaaaa", "aaaaaaaaaaaaaa"}
    for _ in range(150):
        title = " ".join(pick.choice(words) for _ in range(pick.randrange(1, 5))) + pick.choice(["", " (1999)", ", A (2001)"])
        made |= {title, title.upper()}
        for _ in range(2):  # typos
            at = pick.randrange(len(title))
            title = title[:at] + pick.choice(["", "q", "e"]) + title[at + pick.randrange(2):]
            made.add(title)
    movies = spark.createDataFrame([(n, t, None) for n, t in enumerate([*made, None, "It"])], "movie_id long, title string, genres string")
    for distance in (1, 2):
        assert Counter(map(tuple, titles.near_equal_titles(movies, distance).collect())) == plain_pairs(made, distance)


def plain_bursts(rows: list[tuple[int, int]], least: float = 5.0) -> dict:
    """``rows`` are (movie, day); the score is followed day by day."""
    per_day, movies, each = Counter(d for _, d in rows), Counter(m for m, _ in rows), Counter(rows)
    first, last, found = min(per_day), max(per_day), {}
    for movie, total in movies.items():
        score, run = 0.0, []
        for day in range(first, last + 2):
            x, e = each[movie, day], per_day[day] * total / len(rows)
            score = max(0.0, score + x * math.log(2) - e)
            if score > 1e-9 and day <= last:
                run.append((day, score, x, e))
                continue
            if run and max(r[1] for r in run) >= least:
                peak = max(run, key=lambda r: (r[1], -r[0]))
                upto = [r for r in run if r[0] <= peak[0]]
                found[movie, run[0][0]] = (peak[0], sum(r[2] for r in upto), round(sum(r[3] for r in upto), 6), round(peak[1], 6))
            run = []
    return found


def days(date: dt.date) -> int:
    return (date - dt.date(1970, 1, 1)).days


def bursts(found) -> dict:
    return {(r.movie_id, days(r.first_day)): (days(r.peak_day), r.n_ratings, round(r.n_expected, 6), round(r.score, 6)) for r in found.collect()}
