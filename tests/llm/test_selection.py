"""Exact copies, clusters and the resampled draw against brute force, with odd rows.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtally.llm import clustering, exact_dedup, resampling

DOCS = "doc_id long, text string"
VECTORS = "vec_id long, embedding array<double>"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["Ape", "bee", "cat's", "dÉ", "é", "7up", "x"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(0, 30)) for _ in range(300)] + ["Copied, Everywhere"] * 150 + ["copied, everywhere"] * 50
    odd = [(None, "x"), (900, None), (901, ""), (902, " \n"), (903, "long " * 50_000), (904, "É"), (905, "é"), (None, None)]
    return [*enumerate(texts), *odd]


def test_equal_texts_keep_their_largest_id(spark, rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(i)
    docs = spark.createDataFrame(rows, DOCS).select("*", F.lit("clash").alias("digest"), F.lit(1).alias("kept"))
    for share in (0.1, 0.001):
        found = exact_dedup.exact_duplicates(docs, frequent_share=share).collect()
        digests = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
        assert len(found) == len(rows)
        for row in found:
            ids = digests[row.text_sha256]
            best = max((i for i in ids if i is not None), default=None)
            assert (row.keep_id, row.group_size, row.kept) == (best, len(ids), row.doc_id == best)


def test_rows_that_repeat_id_and_text_stay_once(spark):
    docs = spark.createDataFrame([(1, "A"), (1, "a"), (None, "b"), (None, "B")] * 20, DOCS)
    for share in (0.1, 0.9):
        found = exact_dedup.exact_duplicates(docs, frequent_share=share).collect()
        assert Counter((r.doc_id, r.group_size) for r in found if r.kept) == {(1, 40): 1, (None, 40): 1}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_equal_documents_match_their_statement(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    wanted = connection.sql(exact_dedup.EQUAL_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.equal_documents(spark, folder).collect())) == sorted(wanted)


def plain_clusters(vectors: dict[int, list[int]], clusters: int, rounds: int, seed: int):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        homes = {i: nearest(v) for i, v in vectors.items()}
        for c in range(len(centroids)):
            own = [vectors[i] for i, home in homes.items() if home == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (nearest(v), distance(v, centroids[nearest(v)])) for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("step", [1, 128])  # coarse components give many vectors halfway between centroids
def test_clusters_match_plain_arithmetic(spark, step):
    rng = np.random.default_rng(step)
    whole = {i: (rng.integers(-300, 300, 3) // step * step).tolist() for i in range(200)}
    usable = [(i, [x / 256 for x in v]) for i, v in whole.items()]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [math.nan, 0.0, 0.0]), (904, [math.inf, 0.0, 0.0]), (905, [])]
    table = spark.createDataFrame(usable + odd, VECTORS).withColumn("cluster", F.lit("clash"))
    found = clustering.cluster_vectors(table, clusters=9, rounds=3, dimensions=3, seed=2).collect()
    wanted, centroids = plain_clusters(whole, 9, 3, 2)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == wanted
    for r in found:
        assert r.inertia == sum(d for _, d in wanted.values())
        assert r.cluster_inertia == sum(d for c, d in wanted.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_vectors_make_few_clusters(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [9.0, 0.0])], VECTORS)
    found = clustering.cluster_vectors(table, clusters=40, dimensions=2).collect()
    assert [r.distance for r in found] == [0, 0, 0]
    assert len({r.cluster for r in found if r.vec_id == 1}) == 1
    assert clustering.cluster_vectors(table.limit(0), dimensions=2).count() == 0


def test_components_beyond_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9, 0.0])], VECTORS)
    with pytest.raises(Exception, match="a vector has a component beyond"):
        clustering.cluster_vectors(table, dimensions=2).collect()


def plain_features(text: str | None) -> tuple[int, Counter]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def test_draw_matches_plain_arithmetic(spark, rows):
    target = [(1, "the ape and the bee"), (2, None), (3, "X x é")]
    corpus = sum((plain_features(text)[1] for _, text in rows), Counter())
    wanted_like = sum((plain_features(text)[1] for _, text in target), Counter())
    s_all, t_all = corpus.total(), wanted_like.total()
    gain = lambda b: math.floor(1000 * math.log((wanted_like[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    expected, eligible = {}, []
    for i, text in rows:
        if i is None:
            continue
        n_words, features = plain_features(text)
        weight = sum(n * gain(b) for b, n in features.items())
        number = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32)))
        expected[i] = (features.total(), weight, score)
        if n_words >= 20:
            eligible.append((-score, i))
    docs = spark.createDataFrame(rows, DOCS).withColumn("rank", F.lit("clash"))
    found = resampling.resample(docs, spark.createDataFrame(target, DOCS), percent=20).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in found if r.doc_id is not None} == expected
    ranked = {r.doc_id: r["rank"] for r in found if r["rank"]}
    assert ranked == {i: place for place, (_, i) in enumerate(sorted(eligible)[: len(eligible) * 20 // 100], 1)}
    assert len(ranked) > 10


def test_draw_from_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "word " * 30), (2, None), (None, "word " * 30)], DOCS)
    assert resampling.resample(none, some).count() == 0
    found = {r.doc_id: r for r in resampling.resample(some, none, percent=100).collect()}
    assert found[1]["rank"] == 1 and found[None]["rank"] == 2 and found[2]["rank"] is None
    assert found[2].weight == 0 and found[None].score is None
