"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

from tests.llm.rows import documents, odd_texts
from tillpoint.llm.periodic_runs import collapse, describe_runs, find_runs, runs_of


def plain_runs(words, min_words=6, min_repeats=4):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            smallest = not any(part[:-p] == part[p:] for p in range(1, period))
            if end > start and length >= max(min_words, min_repeats * period) and smallest:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts(count):
    draw = random.Random(5)
    for n in range(count):
        letters = "abcdefgh"[: draw.choice([1, 2, 3, 8])]
        text = [draw.choice(letters) for _ in range(draw.randrange(1, 40))]
        if n % 2:
            text += text[-draw.randint(1, 6) :] * draw.randint(1, 6) + [draw.choice(letters)]
        yield text


def test_runs_equal_those_of_trying_every_period():
    for text in texts(1500):
        numbers = [ord(letter) - 96 for letter in text]
        assert runs_of(numbers) == plain_runs(numbers)
        assert runs_of(numbers, 2, 2) == plain_runs(numbers, 2, 2)


def test_collapsing_keeps_the_first_period_of_every_run():
    for text in texts(500):
        runs, collapsed = collapse(" ".join(text).encode())
        assert runs == plain_runs(text)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert collapsed.decode().split() == [word for at, word in enumerate(text) if at not in dropped]


def test_long_run_in_a_long_text():
    words = [b"w%d" % n for n in range(20_000)]
    text = b" ".join(words + words[:300] * 50 + words[5000:9000])
    runs, collapsed = collapse(text)
    assert runs == [(20_000, 15_000, 300)]
    assert collapsed == b" ".join(words + words[:300] + words[5000:9000])


def test_odd_documents(spark):
    rows = [*odd_texts(), (20, "so it goes " * 9), (21, "a b a b a b a b c c c c c c")]
    docs = documents(spark, rows).withColumnRenamed("kept", "runs")
    found = {(row.doc_id, row.collapsed): row for row in find_runs(docs, ["doc_id", "runs", "shard"]).collect()}
    assert found[2, ""].runs == [] and found[3, ""].runs == [] and found[4, ""].runs == []
    assert [tuple(run) for run in found[20, "so it goes"].runs] == [(0, 27, 3)]
    lines = {row.doc_id: row for row in describe_runs(find_runs(docs)).collect()}
    assert len(found) == len(rows) - 1 and describe_runs(find_runs(docs)).count() == len(rows)
    line = lines[21]
    assert (line.n_runs, line.start, line.length, line.period, line.exponent_milli) == (2, 8, 6, 1, 6000)
    assert line.runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert line.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert lines[2].start is None and lines[2].exponent_milli is None and lines[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert describe_runs(find_runs(docs.limit(0))).count() == 0
