"""Corpus operators against plain versions of themselves, on small tables with odd rows."""

from __future__ import annotations

import glob
import math
import os
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose
from tillpoint.llm import (
    decontamination, mixing, near_duplicates, quality, recurrent, repeated_passages, sharding, token_counts,
    token_files,
)
from tillpoint.llm.common import connected_components
from tillpoint.llm.wavelet import WaveletMatrix


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_follow_chains_and_hubs(spark):
    edges = [(n, n + 1) for n in range(10, 60)] + [(100, n) for n in range(101, 140)] + [(5, 5), (139, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {n: 10 for n in range(10, 61)} | {n: 3 for n in [3, *range(100, 140)]}


def test_shares_are_capped_and_the_rest_is_reshared(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 1.0), ("c", 1000, 2.0), ("d", 0, 5.0)], "source string, size long, weight double")
    targets = {r.source: r.target for r in mixing.fill_targets(sources, 2010.0).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 660.0, "c": 1320.0, "d": 0.0})


def test_mix_meets_targets_with_whole_documents(spark, docs, empty):
    many = documents(spark, [(n, prose(n, 20 + n % 90)) for n in range(900)])
    mixed = mixing.mix_sources(many, mixing.cycling_weights(many))
    rows = mixed.collect()
    assert rows == mixing.mix_sources(many, mixing.cycling_weights(many)).collect()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.copies * r["size"] for r in mine) == pytest.approx(mine[0].target, rel=0.01)
        assert max(r.copies for r in mine) <= 3
    odd = mixing.mix_sources(docs, mixing.cycling_weights(docs))
    assert sorted(r["size"] for r in odd.collect()) == sorted(len(words(r.text)) for r in docs.collect())
    assert mixing.repeated(odd).columns == [c for c in docs.columns if c != "size"]
    assert mixing.mix_sources(empty, mixing.cycling_weights(empty)).count() == 0


def test_mix_stage_keeps_all_columns(spark):
    many = documents(spark, [(n, prose(n, 30)) for n in range(60)])
    mixed = many.withColumns({"copies": F.lit(5), "target": F.lit("t"), "source_size": F.lit(1)})
    rows = corpus_pipeline.source_mix(spark, mixed, "")
    assert rows.columns == mixed.columns
    assert {(r["size"], r.copies, r.target, r.source_size) for r in rows.collect()} == {(7, 5, "t", 1)}


def test_shards_are_even_stable_and_cover_all_rows(spark, docs, empty):
    table = sharding.lookup_table(10, 997)
    counts = Counter(table)
    assert set(counts) == set(range(10)) and max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(table, sharding.lookup_table(11, 997)) if b != 10)
    assert moved < 0.25 * len(table)
    with pytest.raises(ValueError):
        sharding.lookup_table(3, 1000)
    placed = sharding.assign_shards(docs, 5, table_size=997)
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0
    assert len({r.shard for r in placed.where("doc_id = 1").collect()}) == 1
    assert sharding.assign_shards(empty, 5, table_size=997).count() == 0


def test_written_shards_hold_all_rows(spark, docs, scratch):
    placed = sharding.assign_shards(docs, 3, table_size=997)
    sharding.write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == docs.count()


def test_repeated_passages_match_brute_force(spark, docs, empty):
    shared = prose(50, 200)
    texts = [*odd_texts(), (20, prose(51, 40) + shared + prose(52, 90)), (21, shared[37:]), (22, "ab" * 900), (23, prose(53, 70) + shared[:450])]
    all_docs = documents(spark, texts)
    size, bodies = 400, [(text or "").encode() for _, text in texts]
    seen = Counter(body[p : p + size] for body in bodies for p in range(len(body) - size + 1))
    expected = []
    for (doc_id, _), body in zip(texts, bodies):
        gone = np.zeros(len(body), dtype=bool)
        for p in range(len(body) - size + 1):
            if seen[body[p : p + size]] > 1:
                gone[p : p + size] = True
        expected.append((str(doc_id), len(body), np.frombuffer(body, dtype=np.uint8)[~gone].tobytes()))
    got = [(str(r.doc_id), r.n_bytes, bytes(r.rest)) for r in repeated_passages.find_repeats(all_docs, size).collect()]
    assert sorted(got) == sorted(expected)
    assert repeated_passages.find_repeats(empty).count() == 0


def test_wavelet_matrix_answers_like_the_sequence():
    random = np.random.default_rng(3)
    for size in (0, 1, 511, 512, 2000):
        tokens = random.integers(0, 70, size).astype(np.uint32)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens).to_bytes())
        assert (matrix.tokens() == tokens).all()
        assert [matrix.access(n) for n in range(0, size, 83)] == tokens[::83].tolist()
        for token in (0, 69, 500):
            assert matrix.occurrences(token).tolist() == np.flatnonzero(tokens == token).tolist()
            assert matrix.count(token, size // 3, size) == (tokens[size // 3 :] == token).sum()


def test_token_files_round_trip(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    back = token_files.read_token_files(token_files.write_token_files(docs, f"{scratch}/tokens", path, 2)).orderBy("start").collect()
    expected = [(str(r.doc_id), tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]
    got = [(str(r.doc_id), np.frombuffer(r.ids, dtype="<u4").tolist()) for r in back]
    assert sorted(got) == sorted(expected)
    assert [r.start for r in back] == np.cumsum([0, *(r.n_tokens for r in back)]).tolist()[:-1]
    assert [r.doc_id for r in back] == sorted((r.doc_id for r in back), key=lambda i: (i is not None, i or 0))
    assert token_files.read_token_files(token_files.write_token_files(empty, f"{scratch}/none", path, 2)).count() == 0


def test_words_encode_as_the_library_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(4)
    letters = "aAbzé ÉßÀÿ'''sdlmtrev019²ªµ×÷!<|>-_~\x7f\x1c\x00漢İſ\u0301\n\t  "  # made up to hit odd splits
    texts = ["".join(draw.choices(letters, k=draw.randrange(25))) for _ in range(5000)]
    texts += ["<|endoftext|>a", "x<|startoftext|>y", "", "Don't! it'S 1,234"]
    encoder, library = token_files.WordEncoder(path), Tokenizer.from_file(path)
    assert encoder.split is not None
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert got == [code.ids for code in library.encode_batch(texts, add_special_tokens=False)]


def test_new_words_merge_together():
    encoder = token_files.WordEncoder(vocabulary("word_bpe_49k.json"))
    encoder.merges = Mock(wraps=encoder.merges)
    encoder.encode([" ".join(f"{word}, {word}" for word in ("ab" * n + "é" * (n % 2) for n in range(1, 300))).encode()])
    assert 0 < len(encoder.merges.mock_calls) <= 2


def test_token_counts_equal_the_library(spark, docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = [(str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path).collect()]
    expected = []
    for r in docs.collect():
        size = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        expected.append((str(r.doc_id), len((r.text or "").encode()), size, size > 1024))
    assert sorted(got) == sorted(expected)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_benchmark_matches_equal_brute_force(spark, docs, empty):
    item = prose(70, 30)
    texts = [*odd_texts(), (30, "Intro, " + item.upper() + "! end"), (31, " ".join(item.split()[5:16])), (32, " ".join(item.split()[5:14])), (33, "so, Two-Words here")]
    items = [(1, item), (2, "two words"), (3, None), (4, "..."), (5, prose(71, 12)), (1, item), (6, prose(2, 120))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {tuple(w[n : n + 10]) for w in map(split, (text for _, text in items)) if w for n in range(max(1, len(w) - 9))}
    expected = []
    for doc_id, text in texts:
        own, hit = split(text), set()
        for size in {len(w) for w in windows}:
            hit |= {n + k for n in range(len(own) - size + 1) if tuple(own[n : n + size]) in windows for k in range(size)}
        expected.append((str(doc_id), len(own), len(hit)))
    found = decontamination.find_matches(documents(spark, texts), benchmark, ["doc_id"]).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in found) == sorted(expected)
    assert next(r.matches for r in found if r.doc_id == 30)[0].asDict() == {"item": 1, "start": 1, "words": 30}
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.where("doc_id in (1, 6)").count() == 0
    assert decontamination.find_matches(docs, benchmark.limit(0), ["doc_id"]).where("n_hit > 0").count() == 0
    assert decontamination.find_matches(empty, benchmark, ["doc_id"]).count() == 0


def test_near_duplicates_equal_brute_force(spark, empty):
    base = prose(80, 300).split()
    edited = [(100 + n, " ".join(w if (k * 7 + n * 13) % 97 > n % 9 else f"e{n}x{k}" for k, w in enumerate(base))) for n in range(40)]
    texts = [*odd_texts(), *edited]
    sets = {}
    for doc_id, text in texts:
        own = words((text or "").lower())
        if doc_id is not None:
            sets[doc_id] = {tuple(own[n : n + 5]) for n in range(max(1, len(own) - 4))} if own else set()
    names = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
    found = near_duplicates.find_groups(documents(spark, texts)).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), names[i]) for i, s in sets.items()}
    assert len(found) == sum(doc_id is not None for doc_id, _ in texts)
    assert near_duplicates.find_groups(empty).count() == 0


def test_similarity_is_estimated_from_merged_sketches():
    sets = [near_duplicates.shingle_set(prose(90, 2000).encode()), near_duplicates.shingle_set((prose(90, 2000) + prose(91, 500)).encode())]
    parts = near_duplicates.registers([*sets, np.union1d(*sets)])
    assert (near_duplicates.merge_registers(parts[0], parts[1]) == parts[2]).all()
    true = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
    guess = near_duplicates.estimate_similarity(parts[:1], parts[1:2], np.array([len(sets[0])]), np.array([len(sets[1])]))
    assert guess[0] == pytest.approx(true, abs=0.15)


def test_chances_of_all_words_add_up_to_one():
    draw = np.random.default_rng(4)
    weights = np.sort(draw.integers(1, 10_000, recurrent.WORDS - 500))[::-1]
    known = recurrent.shares(weights)
    model, start = recurrent.unpack(recurrent.new_model(), known), draw.integers(0, 50, 20)
    chances = lambda: [recurrent.run(model, [np.append(start, n)])[0] - recurrent.run(model, [start])[0] for n in (0, 7, len(weights) - 1)]
    assert np.exp(chances()) == pytest.approx(weights[[0, 7, -1]] / weights.sum(), rel=1e-3)
    recurrent.run(model, [draw.integers(0, 50, 300) for _ in range(40)], [])
    every = recurrent.run(model, [np.array([n]) for n in range(recurrent.WORDS)])
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-3) and np.exp(every[:50]).sum() > 0.5


def test_quality_limits_follow_the_source(spark, docs, empty):
    plain = [(n, prose(n, 90)) for n in range(300)]
    junk = [(900 + n, " ".join(f"{w}$$$#" for w in prose(n, 90).split())) for n in range(6)]
    loops = [(950, "again and again " * 60), (951, "short")]
    kept = quality.filter_quality(documents(spark, [*plain, *junk, *loops]))
    assert sorted(r.doc_id for r in kept.collect()) == [n for n, _ in plain]
    assert kept.columns == docs.columns
    assert quality.judge(docs, ["doc_id"]).count() == docs.count()
    assert quality.judge(empty, ["doc_id"]).count() == 0


def test_text_measures():
    text = "a b c a b c\n\nx# y\nx# y\n é".encode()
    assert quality.measure_text(text) == (11, 13, 2, 4, 1, 6)
    assert quality.measure_text(b"") == (0, 0, 0, 0, 0, 0)
