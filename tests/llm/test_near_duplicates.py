"""Near-duplicate texts and vectors, and connected components, against all pairs."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from pyspark.sql import functions as F

from roadstats.llm import pca_tiles, pigeonring_dedup
from roadstats.operators.components import components


def _classes(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3), (200, 201), (201, 200)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    whole = [e for e in edges if None not in e]
    expected = _classes({x for e in whole for x in e}, whole)
    assert got == {k: v for k, v in expected.items() if k != v}


def test_close_fingerprints_are_linked(spark):
    draw = random.Random(6)
    centres = [draw.getrandbits(64) for _ in range(30)]
    values = {0, 2**64 - 1, *centres}
    for c in centres:
        for bits in (1, 2, 2, 3, 4):
            flipped = c
            for b in draw.sample(range(64), bits):
                flipped ^= 1 << b
            values.add(flipped)
    signed = lambda v: v - 2**64 if v >> 63 else v
    table = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    edges = [tuple(r) for r in pigeonring_dedup.close_pairs(table).collect()]
    ids = sorted(map(signed, values))
    links = [(a, b) for a in ids for b in ids if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert _classes(ids, edges) == _classes(ids, links)
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in edges)


def test_fingerprint_bits_and_document_classes(spark):
    words = "alpha beta gamma delta epsilon zeta".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert pigeonring_dedup.simhash(" ALPHA beta\n gamma delta epsilon zeta ".encode()) % 2**64 == expected
    assert spark.range(1).select(F.xxhash64(F.lit("alpha beta gamma"))).first()[0] % 2**64 == hashes[0]
    texts = [(9, None), (3, ""), (5, " ".join(words)), (4, " ".join(words).upper()), (7, "another text here")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("fp", F.lit("clash"))
    assert {r.doc_id: r.component_id for r in pigeonring_dedup.near_duplicates(docs).collect()} == {9: 3, 3: 3, 5: 4, 4: 4, 7: 7}


def test_close_vectors_are_linked(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(60, 12))
    rows = [(i, (base[i % 60] + draw.normal(scale=0.09, size=12)).tolist(), i % 3 % 2) for i in range(900)]
    odd = [(2000, None, 0), (2001, [0.0] * 12, 0), (2002, [float("nan")] * 12, 0), (2003, [1.0, None], 0), (2004, [1.0, 2.0], None), (2005, [], 0), (2006, [2.0, 4.0], 1), (2007, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in pca_tiles.link_embeddings(table).collect()}
    vectors, labels = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    expected = _classes(range(900), np.argwhere(near).tolist())
    assert near.sum() > 100
    assert all(got[i].n_links == near[i].sum() and got[i].component_id == expected[i] for i in range(900))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(2000, 2006))
    assert (got[2007].component_id, got[2007].kept, got[2006].kept) == (2006, False, True)


def test_exact_copies_are_counted(spark):
    same = [(i, [-0.0 if i % 2 else 0.0, 1.0, 5.0], "x") for i in range(10, 17)]
    near = [(3, [0.01, 1.0, 5.0], "x"), (4, [0.01, 1.0, 5.0], "x"), (5, [0.0, 1.0, 5.0], "y"), (3000, [7.0, 0.0, 0.0], "x")]
    table = spark.createDataFrame(same + near, "vec_id long, embedding array<float>, label string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in pca_tiles.link_embeddings(table).collect()}
    assert got == {i: (8, 3, i == 3) for i in (3, 4, *range(10, 17))} | {5: (0, 5, True), 3000: (0, 3000, True)}
    assert pca_tiles.link_embeddings(table.limit(0)).count() == 0
