"""The ``::`` text readers: round trips through the writer and malformed lines."""

from __future__ import annotations

import os
import tempfile

from cinerate.sources import delimited
from cinerate.sources.tables import read_table
from table_checks import sort_key


def test_round_trip_of_the_three_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="dat-")
    for name, reader in (("raters", delimited.read_users), ("movies", delimited.read_movies),
                         ("ratings", delimited.read_ratings)):
        df = read_table(spark, odd, name)
        delimited.write_delimited(df, os.path.join(out, name))
        back = reader(spark, os.path.join(out, name))
        # An empty string has no written form distinct from NULL in this format.
        want = sorted((tuple(None if v == "" else v for v in r) for r in df.collect()),
                      key=sort_key)
        assert sorted((tuple(r) for r in back.collect()), key=sort_key) == want


def test_malformed_movie_lines(spark):
    folder = tempfile.mkdtemp(prefix="movies-")
    # Made-up catalogue lines with an empty record, a bad id, a short and a long record and a
    # quoted title, followed by one Latin-1 encoded line.
    lines = ["2::::", "x::Bad::A", "4::Short", "5::Long::A::extra",
             '6::"Q::x ""y"" (1991)"::C']
    with open(os.path.join(folder, "movies.dat"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(delimited.read_movies(spark, folder).collect(), key=lambda r: str(r.movie_id))
    assert [tuple(r) for r in got] == [
        (2, None, None), (4, "Short", None), (5, "Long", "A"), (6, 'Q::x "y" (1991)', "C"),
        (None, "Bad", "A")]
    latin = tempfile.mkdtemp(prefix="latin-")
    with open(os.path.join(latin, "movies.dat"), "wb") as fh:
        fh.write("1::Café: Two, The (1990)::A|B\n".encode("latin-1"))
    row = delimited.read_movies(spark, latin, encoding="ISO-8859-1").first()
    assert tuple(row) == (1, "Café: Two, The (1990)", "A|B")
