"""Packing into sequences and sharding, against round trips and bounds."""

import collections
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from roadstats.llm import dominance_packing, ring_sharding
from roadstats.llm.tokens import WordEncoder, tokenizer_path


def test_word_by_word_ids_are_those_of_the_whole_text():
    plain = Tokenizer.from_file(tokenizer_path())
    plain.encode_special_tokens = True
    encoder = WordEncoder(tokenizer_path())
    for text in ["", "It's 5.5%% DON'T!! a.b. .. .a İ. K. ﬁ é. A*́b a.́ ª. ²%", "x\x1c! ́a b. <|endoftext|>"]:
        assert encoder.encode(text.encode()) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encoder.encode(None) == b""


def test_packing_places_every_token_once(spark):
    draw = random.Random(2)
    texts = [None, "", "word", "word"] + ["go " * draw.randint(1, 60) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, "word", "x")], "doc_id long, text string, piece string")
    rows = dominance_packing.pack_documents(docs, tokenizer_path(), capacity=32).collect()
    encoder = WordEncoder(tokenizer_path())
    ids = {i: encoder.encode((t or "").encode()) + dominance_packing.END for i, t in enumerate(texts)}
    used = collections.defaultdict(list)
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
        used[r.sequence_id].append((r.offset, r.length))
    for spans in used.values():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends <= 32
    total = sum(len(x) // 4 for x in ids.values()) + 2
    assert sum(r.length for r in rows) == total and len(used) <= 1.1 * -(-total // 32)
    assert dominance_packing.pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_dominating_sets_never_cost_a_sequence():
    def fewest(pieces, room):
        """Exact number of sequences by trying every place for the next piece."""
        best = [len(pieces)]

        def go(i, bins):
            if len(bins) >= best[0]:
                return
            if i == len(pieces):
                best[0] = len(bins)
                return
            for b in sorted(set(bins)):
                if b >= pieces[i]:
                    rest = list(bins)
                    rest.remove(b)
                    go(i + 1, [*rest, b - pieces[i]])
            go(i + 1, [*bins, room - pieces[i]])

        go(0, [])
        return best[0]

    draw = random.Random(7)
    for _ in range(60):
        pieces = sorted((draw.randint(2, 20) for _ in range(8)), reverse=True)
        left = dict(collections.Counter(pieces))
        fixed = sum(times for times, _ in dominance_packing.dominating_sets(left, 20))
        rest = sorted(collections.Counter(left).elements(), reverse=True)
        assert fixed + fewest(rest, 20) == fewest(pieces, 20)


def test_shards_are_even_and_slots_have_no_gaps(spark):
    draw = random.Random(4)
    rows = [(i, draw.randint(1, 2000), "x") for i in range(2000)] + [(None, 5, "x"), (None, 5, "x"), (7, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, size long, shard string")
    placed = ring_sharding.assign_shards(docs, 6).collect()
    load, slots = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        load[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and max(load.values()) < 1.01 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert ring_sharding.assign_shards(docs.limit(0), 6).count() == 0


def test_one_more_shard_moves_few_cells():
    cells = [(c * 13, 100) for c in range(8000)]
    before, after = (ring_sharding.place_cells(cells, n, 0.05) for n in (24, 25))
    assert sum(before[c] != after[c] for c in before) < 0.2 * len(cells)


def test_packing_keeps_large_keys_beside_null_ones(spark):
    large = (1 << 60) + 1
    docs = spark.createDataFrame([(large, "word"), (None, "word")], "doc_id long, text string")
    assert {r.doc_id for r in dominance_packing.pack_documents(docs, tokenizer_path()).collect()} == {large, None}
