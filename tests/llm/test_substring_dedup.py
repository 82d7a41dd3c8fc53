"""Removal of repeated passages against counting every window."""

import collections
import random

import pytest

from roadstats.llm import substring_dedup as dedup


def plain(texts, size):
    words = [(t or "").encode().split() for t in texts]
    seen = collections.Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    results = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        results.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return results


def made_up_texts():
    draw = random.Random(3)
    words = lambda n, of=300: [f"w{draw.randrange(of)}" for _ in range(n)]
    shared, edge = words(60), words(7)
    texts = [None, "", " \n", "short text", "short text", "éß 漢字 " * 9, " ".join(words(7)), "a " * 400, "a b " * 50, "b a b " * 30]
    texts += [" ".join(edge)] * 2 + [" ".join(words(20) + shared[draw.randrange(20) :][: draw.randint(3, 40)] + words(20)) for _ in range(60)]
    texts += [" ".join(words(draw.randint(1, 80), 4)) for _ in range(40)]
    whole = words(200)
    for _ in range(6):
        near = list(whole)
        near[draw.randrange(200)] = "changed"
        texts.append("\t".join(near))
    return texts + [" ".join(whole), " ".join(whole)]


def removed(spark, texts, size):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "id long, text string, KEPT string, content long")
    found = dedup.remove_repeats(docs, size)
    assert found.columns == ["id", "text", "content", "n_words", "n_removed", "kept"]
    rows = sorted(found.collect(), key=lambda r: r.id)
    assert [(r.text, r.content) for r in rows] == list(zip(texts, range(len(texts))))
    return [tuple(r)[3:] for r in rows]


@pytest.mark.parametrize("size", [7, 35])
def test_repeats_are_those_of_all_windows(spark, size):
    texts = made_up_texts()
    assert removed(spark, texts, size) == plain(texts, size)


def test_frequent_anchors_and_long_texts(spark, monkeypatch):
    """All windows dealt out one by one."""
    monkeypatch.setattr(dedup, "FREQUENT", 1)
    texts = made_up_texts()
    assert removed(spark, texts, 7) == plain(texts, 7)


def test_texts_taken_up_in_blocks_are_put_together(monkeypatch):
    monkeypatch.setattr(dedup, "BLOCK", 10)
    monkeypatch.setattr(dedup, "CHUNK", 50)
    texts = [t and t.encode() for t in made_up_texts()]
    for text, parts in zip(texts, range(len(texts))):
        words = (text or b"").split()
        rows = [[0, 0, []]]
        for chunk in dedup._blocks([text], 7):
            rows[0][2] += [(w, dedup.np.zeros(len(w), bool)) for _, w in chunk]
        assert dedup._put_together(rows, 7)[0].as_py() == {"n_words": len(words), "n_removed": 0, "kept": b" ".join(words)}


def test_no_rows(spark):
    assert dedup.remove_repeats(spark.createDataFrame([], "text string")).collect() == []
