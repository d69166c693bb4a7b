"""CSV line scans, similar movies, forced refits, tuning and the backtest, against brute-force versions."""

import csv
from collections import defaultdict

import numpy as np
from comparing import as_multiset

from reelrank.operators import ratings, topk
from reelrank.plans import  storage
from reelrank.sources import tables


def test_movie_scan_equals_a_csv_reader(spark, medium_dir):
    rows = tables.read_table(spark, medium_dir, tables.MOVIE_CSV_LINES).collect()
    good = {r.file_id for r in rows if r.line_no == 1 and r.line.lower() == "movieid,title,genres"}
    want = []
    for r in rows:
        if r.file_id in good and r.line_no > 1 and r.line.strip():
            number, title, genres = (next(csv.reader([r.line])) + [None] * 3)[:3]
            want.append((int(number) if number.lstrip("-").isdigit() else None, title or None, genres or None))
    assert as_multiset(storage.movies_csv_scan(spark, medium_dir).collect()) == as_multiset(want)


def test_similar_movies_equal_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = {k: random.normal(size=4).astype(np.float32) for k in range(1, 60)}
    vectors |= {k: vectors[1] * np.float32(k) for k in range(60, 68)} | {99: np.zeros(4, np.float32)}
    rows = [(k, v.tolist()) for k, v in vectors.items()]
    got = defaultdict(list)
    for r in topk.similar_movies(spark.createDataFrame(rows, "id int, features array<float>")).orderBy("movieID", "rank").collect():
        assert r.similar_movieID != r.movieID
        got[r.movieID].append(r.similarity)
    del vectors[99]
    for k, v in vectors.items():
        cosines = [float(v.astype(float) @ w.astype(float) / np.linalg.norm(v.astype(float)) / np.linalg.norm(w.astype(float))) for j, w in vectors.items() if j != k]
        assert np.allclose(got.pop(k), sorted(cosines)[:-6:-1], atol=1e-7)
    assert not got
