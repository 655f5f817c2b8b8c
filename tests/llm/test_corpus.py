"""Corpus operators on small tables: brute force, round trips and odd rows.  All texts are made up."""

from __future__ import annotations

import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomtally.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    quality,
    sharding,
    token_codes,
    toxicity,
)
from roomtally.llm.components import connected_components

DOCS = "doc_id long, text string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, copies, repeated rows, near copies and a long text."""
    base = prose(1, 60)
    rows = [(None, base), (1, base), (2, base), (2, base), (3, base + " more"), (4, None), (5, ""), (6, " \n\t"), (7, "one two")]
    return spark.createDataFrame([*rows, (8, prose(2, 30_000)), (9, "ünï " * 9)], DOCS)


def test_components_match_a_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(40)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long"), "a", "b")
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {tuple(r) for r in found.collect()} == {(x, root[x]) for x in linked}


def test_near_duplicates_of_odd_rows(odd):
    found = {(r.id, r.n_shingles): r.component_id for r in jaccard_join.near_duplicate_groups(odd).collect()}
    assert found[1, 56] == found[2, 56] == found[3, 57] == 1
    assert found[None, 56] == 1 or found[None, 56] is None
    assert found[4, 0] == 4 and found[5, 0] == 5 and found[6, 0] == 6 and found[7, 1] == 7


def test_a_document_loaded_twice_stays_once(spark):
    rows = [(1, prose(90, 40)), (2, prose(91, 40)), (3, prose(90, 40))]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows + rows, DOCS), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 2]


def test_signature_tree_keeps_every_connection():
    rng = np.random.default_rng(3)
    seeds = [np.unique(rng.integers(0, 1 << 63, 60, np.uint64)) for _ in range(12)]
    sets = [np.unique(np.concatenate([rng.choice(s, 54, False), rng.integers(0, 1 << 63, k, np.uint64)])) for s in seeds for k in range(8)]
    plain = jaccard_join.Groups(len(sets))
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[a], sets[b]))
        if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            plain.connect(a, b)
    joined = jaccard_join.Groups(len(sets))
    for a, b in jaccard_join.join_sets(sets):
        joined.connect(a, b)
    same = lambda g: g.root[:, None] == g.root[None]
    assert (same(plain) == same(joined)).all() and plain.links


def test_large_cohorts_are_joined_block_by_block(spark, monkeypatch):
    base = prose(4, 300).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2_000)
    assert {r.component_id for r in jaccard_join.near_duplicate_groups(docs).collect()} == {0}


def test_texts_of_one_template_are_joined_in_bounded_blocks(spark, monkeypatch, tmp_path):
    template = prose(70, 200)
    texts = [f"{template} {prose(200 + i, 100)}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts + [f"{text} more" for text in texts])), DOCS)
    join_block, folder = jaccard_join._join_block, str(tmp_path)

    def watched(block: pa.Table) -> pa.Table:
        with open(os.path.join(folder, f"{block.num_rows}-{block.column('id')[0]}-{os.urandom(4).hex()}"), "w"):
            return join_block(block)

    monkeypatch.setattr(jaccard_join, "_join_block", watched)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 6_000)
    assert {r.id: r.component_id for r in jaccard_join.near_duplicate_groups(docs).collect()} == {i: i % 60 for i in range(120)}
    assert 10 < max(int(name.split("-")[0]) for name in os.listdir(folder)) < 60


def test_shards_are_as_even_as_groups_allow(spark):
    rng = random.Random(2)
    sizes = [rng.randint(1, 400) for _ in range(90)]
    ends = list(itertools.accumulate(sizes))
    cuts = sharding.minimax_cuts(spark.createDataFrame([(e,) for e in ends], "end long"), ends[-1], 7)

    def feasible(capacity: int) -> bool:
        shards, held = 1, 0
        for size in sizes:
            if held + size > capacity:
                shards, held = shards + 1, 0
            held += size
        return max(sizes) <= capacity and shards <= 7

    best = next(c for c in itertools.count(ends[-1] // 7) if feasible(c))
    assert max(np.diff([0, *cuts, ends[-1]])) == best


def test_shards_of_odd_rows(spark, odd):
    rows = sharding.assign_shards(odd, 4).collect()
    assert len(rows) == 11
    for shard, group in itertools.groupby(sorted(rows, key=lambda r: (r.shard, r.slot)), key=lambda r: r.shard):
        assert [r.slot for r in group] == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id in (None, 1, 2)}) == 1
    assert sharding.assign_shards(odd.limit(0), 4).count() == 0


def test_long_texts_encode_as_a_whole():
    encoding = byte_bpe.load_encoding(RANKS)
    text = "It's 12  o'clock, \n\n naïve — 日本語 x  y " * 50
    pieces = list(byte_bpe.safe_pieces(text, 40))
    assert "".join(pieces) == text and len(pieces) > 5
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("space", ["\n", " ", "\t", "\r\n", "\u3000"])
def test_long_white_space_encodes_as_a_whole(space):
    encoding = byte_bpe.load_encoding(RANKS)
    for text in (space * 12_000, f"a{space * 12_000}b", f"{space * 12_000}!{space * 11_000} x {space * 9}y"):
        assert byte_bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)
    longest = f"a{space * 1_000_000}b"
    assert encoding.decode_bytes(byte_bpe.encode_text(encoding, longest).tolist()).decode() == longest


def test_bytes_come_back(odd):
    encoded = byte_bpe.encode_texts(odd.withColumn("ids", F.lit("clash")), RANKS)
    for row in byte_bpe.decode_ids(encoded, RANKS).collect():
        assert row.decoded.decode() == (row.text or "")


def test_codes_give_single_tokens_and_all():
    ids = np.array([0, 255, 256, 65_536, 2**32 - 1, *range(3_000)], np.uint32)
    payload = token_codes.pack_ids(ids)
    assert (token_codes.unpack_ids(payload) == ids).all()
    assert [token_codes.token_at(payload, i) for i in range(len(ids))] == ids.tolist()
    assert len(token_codes.unpack_ids(token_codes.pack_ids(np.empty(0, np.uint32)))) == 0


def test_token_files_hold_every_document(spark, odd, tmp_path):
    token_codes.write_token_files(odd, WORDS, str(tmp_path / "tokens"))
    rows = sorted(token_codes.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    tokenizer = token_codes.word_encoder(WORDS).tokenizer
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    start = 0
    for row in rows:
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert row.start == start and ids == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        start += len(ids)
    assert len(rows) == 11


def test_vector_links_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)
    seeds = rng.normal(size=(40, 8))
    vectors = (seeds[rng.integers(0, 40, 400)] + rng.normal(size=(400, 8)) * 0.12).round(1)
    labels = rng.integers(0, 2, 400)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    strange = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [None] * 8, 0), (904, rows[0][1], None), (None, rows[0][1], 0)]
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 50)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    table = spark.createDataFrame(rows + strange, "vec_id long, embedding array<double>, label int")
    found = {r.id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= embedding_dedup.COSINE) & (labels[:, None] == labels[None])
    assert [found[i].n_links for i in range(400)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[a].component_id == found[b].component_id for a, b in zip(*np.nonzero(linked)))
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 904, None))


def test_benchmark_passages_are_found_word_for_word(spark):
    item = prose(11, 20)
    rows = [(1, prose(12, 30) + " " + item.upper() + ", " + prose(13, 5)), (2, prose(14, 50)), (3, None), (4, "short item"), (5, "Éa b")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_hit", F.lit("clash"))
    items = spark.createDataFrame([(7, item), (8, "Short, item"), (9, None), (10, "éa b"), (None, "x")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.found_items, r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: (55, 20, ["7"], True), 2: (50, 0, [], False), 3: (0, 0, [], False), 4: (2, 2, ["8"], True), 5: (2, 0, [], False)}


def test_repeated_lines_stay_once(spark):
    line, other = prose(21, 40), prose(22, 40)
    close = re.sub(r" \w+$", "", line)
    rows = [(1, f"{line}\nshort\n\nx"), (2, f"{other}\n{line.upper()}\nshort\n\n"), (3, None), (4, ""), (5, prose(23, 40)), (6, line), (7, close)]
    docs = spark.createDataFrame(rows, DOCS).select("*", F.lit(1).alias("gone"), F.lit(2).alias("doc_key"), F.lit(3).alias("dropped_lines"))
    left = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in left} == {1: rows[0][1], 2: f"{other}\n\n", 3: None, 4: "", 5: rows[4][1], 6: "", 7: ""}
    assert {(r.gone, r.doc_key) for r in left} == {(1, 2)} and {r.doc_id: r.dropped_lines for r in left}[2] == 2
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_text_of_many_equal_lines_keeps_one(spark):
    text = "\n".join(["the very same line"] * 100_000)
    left = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, text)], DOCS)).collect()
    assert [(r.text, r.dropped_lines) for r in left] == [("the very same line", 99_999)]


def words_apart(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_copies_match_brute_force(spark):
    rng, lines = random.Random(12), []
    for i in range(60):
        words = prose(3000 + i, rng.randint(5, 25)).split()
        for _ in range(3):  # every copy has some words changed, dropped or added
            copy = list(words)
            for _ in range(rng.randint(0, len(words) // 3)):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
            lines.append(" ".join(copy))
    rows = [(i, line) for i, line in enumerate(lines)]
    alike = {
        (i, j) for (i, a), (j, b) in itertools.combinations(rows, 2)
        if 5 * words_apart(a.split(), b.split()) <= max(len(a.split()), len(b.split()))
    }
    keyed = spark.createDataFrame(rows, "line_key long, line string")
    groups = {r.line_key: r.group_key for r in line_dedup.line_groups(keyed, line_dedup.with_sketches(keyed)).collect()}
    caught = [groups.get(i, i) == groups.get(j, j) for i, j in alike]
    assert len(alike) > 50 and np.mean(caught) >= 0.9
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in alike:
            root[i] = root[j] = min(root[i], root[j])
    assert all(root[i] == root[group] for i, group in groups.items())  # and nothing else is joined


def test_lines_with_a_fifth_of_their_words_changed_are_found(spark):
    rng, rows = random.Random(8), []
    for i in range(300):
        words = prose(1000 + i, (5, 10, 30, 60)[i % 4]).split()
        copy = list(words)
        for at in rng.sample(range(len(words)), len(words) // 5):
            copy[at] = f"other{i}x{at}"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(copy))]
    found = {r.doc_id: r.dropped_lines for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(found[2 * i + 1] for i in range(300)) >= 0.97 * 300
    assert not any(found[2 * i] for i in range(300))


def test_near_copies_are_found_beside_a_line_that_is_none(spark, monkeypatch):
    # All lines share one bucket, so only one of them is its smallest.
    buckets = line_dedup.line_buckets
    monkeypatch.setattr(line_dedup, "line_buckets", lambda rows: buckets(rows).withColumn("buckets", F.array(F.lit(1))))
    lines = [prose(i, 30) for i in range(40, 46)]
    rows = list(enumerate(lines + [re.sub(r" \w+$", " changed", line) for line in lines]))
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found if r.dropped_lines} == set(range(6, 12))


def test_white_space_makes_no_other_line(spark):
    rows = [(1, "All rights reserved."), (2, "All  rights\treserved.\r\nYes."), (3, "\u00a0All rights reserved. \nYes.")]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: "All rights reserved.", 2: "Yes.", 3: ""}


def test_toxicity_judges_clauses():
    grammar = toxicity.Grammar()
    strongest = lambda text: toxicity.text_weights(grammar, text)[0]
    assert strongest("You are an idiot.") > strongest("The idiot left.") > strongest("He is not an idiot.") > 0
    assert strongest("A quiet day.") == strongest("") == strongest("grandidiot") == 0


def test_composed_transducer_equals_one_after_another():
    grammar = toxicity.Grammar(target_factor=1.7, negated_factor=0.3, reported_factor=0.6)
    chance = random.Random(5)
    for _ in range(300):
        symbols = [(chance.choice(["insult", "threat", "target", "negation", "report"]), chance.random()) for _ in range(chance.randrange(9))]
        read, weights, end = [s for s, _ in symbols], [w for _, w in symbols], 1.0
        for machine in grammar.transducers():
            state = 0
            for i, symbol in enumerate(read):
                state, read[i], factor = machine.step(state, symbol)
                weights[i] *= factor
            end *= machine.ends[state]
        assert toxicity.composed(grammar).weigh(symbols) == pytest.approx(sum(weights) * end)


def test_toxicity_of_odd_rows(odd):
    docs = odd.withColumn("strongest_clause", F.lit("mine")).withColumn("all_clauses", F.lit(7))
    scored = toxicity.score_toxicity(docs, toxicity.Grammar())
    assert scored.columns == [*docs.columns, "score"]
    assert scored.where("strongest_clause = 'mine' and all_clauses = 7 and score between 0 and 1").count() == odd.count()
    assert toxicity.score_toxicity(docs.limit(0), toxicity.Grammar()).count() == 0


def test_toxicity_learns_inflected_insults(spark):
    rows = [(i, prose(i, 40) + (" zubrokkel" + "aeiou"[i % 5] if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (None, None)], DOCS)
    scored = toxicity.score_toxicity(docs, toxicity.fit_grammar(docs, labels)).where("doc_id >= 300").collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in scored)


def test_quality_tells_junk_from_prose(spark):
    junk = [prose(i, 60).upper().replace(" ", "!! ") for i in range(30)] + [f"{prose(i, 1)} " * 80 for i in range(30)]
    docs = spark.createDataFrame(list(enumerate([prose(i, 80) for i in range(200)] + junk + [None, ""])), DOCS)
    rows = quality.score_quality(docs, quality.fit_quality(docs)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 200) for r in rows if r.doc_id < 260]) > 0.9
    assert len(quality.votes(pa.array([None, ""]))) == 2
