"""Quality statistics, outliers, language identification and source mixing on small made-up rows."""

import collections
import random

import numpy as np

import pytest
from pyspark.sql import functions as F

from roadstats.llm import cross_parsing, entropy_mix, robust_quality

TEXTS = [
    None, "", " \n\t", "one", "a b c a b c", "x\nx\n \ny\nx", "# a | b\n# a | b", "a a a a", "é ü ß\x0bz",
    "w " * 3000, "the cat sat on the mat and the cat sat on the hat",
]


def _statistics(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    seen = collections.defaultdict(list)
    for i in range(len(words) - 2):
        seen[tuple(words[i : i + 3])].append(i)
    covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    rows = robust_quality.text_statistics(docs).collect()
    assert {r.doc_id: tuple(r[c] for c in robust_quality.STATISTICS) for r in rows} == {i: _statistics(t) for i, t in enumerate(TEXTS)}


def test_outliers_are_rejected_in_their_group(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 7)))
    clean = [(i, " ".join(word() for _ in range(80)), "en", None if i % 2 else "s") for i in range(300)]
    odd = [(1000 + i, " ".join(word() + "%%%" for _ in range(80)), "en", "s") for i in range(20)]
    short = [(2000, None, None, None), (2001, "too short", "en", "s"), (2001, "too short", "en", "s")]
    docs = spark.createDataFrame(clean + odd + short, "doc_id long, text string, lang string, source string")
    rows = robust_quality.reject_outliers(docs, min_group=50, starts=20).collect()
    assert len(rows) == len(clean + odd + short)
    assert {r.doc_id for r in rows if r.kept} == {c[0] for c in clean}
    assert {r.doc_id for r in rows if r.base_failed} == {2000, 2001}
    assert robust_quality.reject_outliers(docs.limit(0), starts=2).count() == 0


def _plain_determinant(x, half):
    """Least log-determinant over 300 random starts, each taken to its end."""
    floors = np.diag(np.square(list(robust_quality.COMPONENTS.values())))
    p = x.shape[1]
    factor = 0.5 / robust_quality.chi2_cdf(robust_quality.chi2_quantile(0.5, p), p + 2)
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(300):
        part, last = x[draw.choice(len(x), p + 1, replace=False)], np.inf
        while True:
            scatter = factor * np.cov(part.T, bias=True) + floors
            found = np.linalg.slogdet(scatter)[1] if len(part) == half else np.inf
            if found < np.inf and found > last - 1e-9:
                break
            gap, last = x - part.mean(axis=0), found
            part = x[np.argsort(np.einsum("ij,ij->i", gap @ np.linalg.inv(scatter), gap))[:half]]
        best = min(best, last)
    return best


def test_outliers_hidden_from_single_columns_are_found(spark):
    """One row in five breaks the ties between columns, which no column shows alone."""
    draw, rows, n, kinds = np.random.default_rng(7), [], 400, "abc"
    groups = {}
    for kind in kinds:
        mix = draw.normal(size=(4, 4))
        x = draw.normal(size=(n, 2)) @ mix[:2] + 0.1 * draw.normal(size=(n, 4))
        odd = slice(0, n // 5)
        side = np.linalg.svd(mix[:2])[2][3]
        x[odd] = x[odd] * 0.3 + 2.5 * side
        groups[kind] = x
        rows += [(kind, *map(float, r), int(draw.integers(1 << 62))) for r in x]
    vectors = spark.createDataFrame(rows, "__group string, __x0 double, __x1 double, __x2 double, __x3 double, __u long")
    limit = robust_quality.chi2_quantile(1 - 1e-5, 4)
    for r in robust_quality._estimates(vectors, 0.5, 100).collect():
        lower = np.array([[r[f"__l{i}{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
        centre = np.array([r[f"__m{i}"] for i in range(4)])
        far = np.square(np.linalg.solve(lower, (groups[r["__group"]] - centre).T)).sum(axis=0) > limit
        assert far[: n // 5].all() and far[n // 5 :].mean() < 0.02
        assert 2 * np.log(np.diag(lower)).sum() < _plain_determinant(groups[r["__group"]], n // 2) + 0.05


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    learned = spark.createDataFrame([(text(x), x) for x in ("aa", "bb") for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    asked = [(i, text("ab"[i % 2] * 2), "clash") for i in range(20)] + [(90, None, ""), (91, "12 !", ""), (92, "", ""), (93, text("aa") * 300, "")]
    docs = spark.createDataFrame(asked, "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in cross_parsing.identify_documents(docs, learned).collect()}
    assert all(got[i][0] == "ab"[i % 2] * 2 and 0 < got[i][1] <= 1 for i in range(20))
    assert [got[i] for i in (90, 91, 92)] == [("und", 0.0)] * 3 and got[93][0] == "aa"
    assert {r.lang_pred for r in cross_parsing.identify_documents(docs, learned.limit(0)).collect()} == {"und"}


def test_phrases_match_a_plain_parse():
    sample, text = "abracadabra abba", "abba cadabrac zab"
    languages = cross_parsing.learn_languages({"x": [sample]})
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample + " ":
            size += 1
        phrases, at = phrases + 1, at + size
    symbols, starts = cross_parsing._symbols([text], languages.symbols)
    # The end of a text counts as a blank, which here starts a phrase of its own.
    assert cross_parsing.count_phrases(symbols, starts, languages.parsers[0])[0] in (phrases, phrases + 1)


def test_languages_of_large_alphabets_are_told_apart():
    draw = random.Random(4)
    alphabets = {"low": range(0x4E00, 0x4F80), "one": range(0x6000, 0x6200), "two": range(0x6000, 0x6200), "kana": range(0x3042, 0x3094)}
    words = {name: ["".join(chr(draw.choice(letters)) for _ in range(3)) for _ in range(300)] for name, letters in alphabets.items()}
    text = lambda name, n: "".join(draw.choices(words[name], k=n))
    languages = cross_parsing.learn_languages({name: [text(name, 300) for _ in range(8)] for name in words})
    asked = [name for name in words for _ in range(20)]
    assert cross_parsing.classify([text(name, 30) for name in asked], languages)[0].tolist() == asked


def test_mix_reaches_targets(spark):
    draw, n = random.Random(1), 400
    sizes = [(i, draw.choice(["a", "b", "b", "b", "c", None]), int(draw.lognormvariate(4, 1))) for i in range(n)]
    docs = spark.createDataFrame(sizes + [(n, "empty", 0), (n + 1, "a", None)], "doc_id long, source string, size long")
    rows = entropy_mix.mix_sources(docs, [1, 2, 3]).collect()
    assert len(rows) == n + 2 and all(0 <= r.copies <= 3 for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * (r["size"] or 0)
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(sum(s for _, _, s in sizes))
    for source, goal in target.items():
        assert taken[source] == pytest.approx(goal, abs=max(20, 0.01 * goal))
    assert entropy_mix.mix_sources(docs.limit(0), [1]).count() == 0


def test_a_text_repeated_often_does_not_crowd_out_a_language(spark):
    rows = [("the same text again", "en")] * 5000 + [(f"another text number {i}", "en") for i in range(20)]
    samples = cross_parsing.sample_languages(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=64)
    assert len(samples["en"]) == 21


def test_samples_are_not_all_taken_from_the_start_of_texts(spark):
    rows = [("shared opening " * 10 + f"{i} " * 500, "en") for i in range(100, 140)] + [("short", "en")]
    samples = cross_parsing.sample_languages(spark.createDataFrame(rows, "text string, lang string"), chars_per_doc=100)["en"]
    assert len(samples) == 41 and "short" in samples and all(len(s) == 100 for s in samples if s != "short")
    assert sum("opening" in s for s in samples) < 20
