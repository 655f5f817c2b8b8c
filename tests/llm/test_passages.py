"""Benchmark passages against a plain search, and each pipeline stage over odd and missing rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomtally.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def plain_contamination(text: str | None, items: dict[str, str]) -> tuple[int, int, list[str], bool]:
    """Look at every place of a text for every window of every item."""
    have, hit, found = words(text), set(), set()
    for item, passage in items.items():
        want = words(passage)
        size = min(13, len(want))
        for i in range(len(want) - size + 1) if want else ():
            for at in range(len(have) - size + 1):
                if have[at : at + size] == want[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(have), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(have)


def test_passages_match_a_plain_search(spark):
    # Made-up texts over few words, so that windows overlap, repeat and nearly match.
    chance = random.Random(3)
    some = lambda n: [chance.choice(["Ab", "b", "c", "É", "e5", "f"]) for _ in range(n)]
    passages = {f"i{k}": some(n) for k, n in enumerate((15, 30, 13, 4, 2, 0, 20))}
    texts: list[str | None] = [None, "", "..., !"]
    for _ in range(60):
        parts = some(chance.randrange(40))
        for _ in range(chance.randrange(3)):
            passage = list(passages[f"i{chance.randrange(7)}"])
            if passage and chance.random() < 0.3:
                passage[chance.randrange(len(passage))] = "changed"
            parts += [*passage, *some(chance.randrange(200))]
        texts.append(chance.choice([" ", ", ", "\n"]).join(parts))
    items = {k: " ".join(v) for k, v in passages.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([*items.items(), (None, "b c"), ("null", None)], "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.found_items, r.contaminated) for r in found.collect()}
    assert got == {i: plain_contamination(text, items) for i, text in enumerate(texts)}


def test_terms_near_each_other_match_a_plain_search(spark):
    chance = random.Random(4)
    texts = [[chance.choice("abcdefghij") for _ in range(chance.randrange(1, 30))] for _ in range(40)]
    items = {"x": {"a", "b", "c"}, "y": {"d"}, "z": {"e", "f", "g", "h"}}
    index = spark.createDataFrame([(w, i, at) for i, text in enumerate(texts) for at, w in enumerate(text)], "term string, doc_key long, position int")
    terms = spark.createDataFrame([(k, t) for k, v in items.items() for t in v], "item_id string, term string")
    got = {(r.item_id, r.doc_key, r.start) for r in decontamination.proximity_matches(index, terms, 6).collect()}
    want = set()
    for item, asked in items.items():
        for i, text in enumerate(texts):
            starts = [at for at, w in enumerate(text) if w in asked and asked <= set(text[at : at + 6])]
            want |= {(item, i, min(starts))} if starts else set()
    assert got == want and len(want) > 20


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_missing_rows(spark, tmp_path, name, stage):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(1, clean, "mine", 5), (2, None, None, None), (3, "", "", 0), (4, "a\n\n" * 50, "x", 1), (None, "other words", "x", 2)]
    # Columns that are called like those which the stages work with.
    rows = [(*row, 7, "a", 8) for row in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc_key string, gone int, n_words int, toxicity_score string, dropped_lines int")
    spark.createDataFrame([(1, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i", None), (None, "x"), ("j", "none of these words")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = stage(spark, docs, str(tmp_path))
    found = {r.doc_id: r for r in kept.collect()}
    assert found[1][-5:] == ("mine", 5, 7, "a", 8) or name == "encoding"
    if name != "encoding":
        assert kept.columns == docs.columns and found[1].text == clean
    assert stage(spark, docs.where(F.lit(False)), str(tmp_path)).count() == 0
