"""Document operators against brute force, on small rows built here."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm.bloom import build_bloom
from starloom.llm.boosted_trees import fit_trees
from starloom.llm.doc_stats import document_stats
from starloom.llm.mixing import cyclic_weights, mix_sources, word_count
from starloom.llm.quality_rules import judge, learn_rules
from starloom.llm.repeated_passages import (BUCKET_BYTES, anchors, common_anchors, count_buckets, cut_spans,
                                             repeated_spans, shared_anchors, with_spans)
from starloom.llm.sharding import shuffle_into_shards
from starloom.llm.simhash import near_links, simhash_groups

SCHEMA = "doc_id long, text string, source string, component_id string"


def corpus() -> list[tuple]:
    """Made-up documents: copies, edits, empty and null texts, a very long one, odd white space."""
    rng = random.Random(3)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = text(200)
    texts = [base, base, base.replace(" ", "\n", 3), base + " tail", text(80) + base[:400], None, "", "é" * 60,
             "one two", text(20_000), "  x y", "ab " * 100, base, *[text(60) for _ in range(20)]]
    return [(i, t, None if i % 7 == 6 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, nothing):
    prints = {i: slow_fingerprint(t) for i, t, *_ in corpus()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash_groups(docs, rows_per_block=8).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash_groups(nothing).count() == 0


def test_tiles_find_every_near_pair():
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    prints = np.unique(np.concatenate([seeds, seeds ^ np.uint64(0b1011), seeds[:50] ^ np.uint64(1 << 40)]))
    one, other = near_links(prints, None, 4)
    assert len(one) == len(prints) - len(seeds)
    assert (np.bitwise_count(one ^ other) <= 8).all()


def test_passages_match_brute_force(docs, nothing):
    texts = {i: (t or "").encode() for i, t, *_ in corpus()}
    first = {}
    for i, raw in texts.items():
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], i)
    want = {}
    for i, raw in texts.items():
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < i:
                gone[k:k + 50] = True
        want[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    for common in (100_000, 2):           # with and without anchors that count as common
        rows = with_spans(docs, repeated_spans(docs, common=common)).collect()
        assert {r.doc_id: cut_spans((r.text or "").encode(), r.spans) for r in rows} == want
    assert repeated_spans(nothing).count() == 0


def test_rows_of_one_id_lose_only_their_own_repeats(spark):
    rng = random.Random(6)
    one, two, new = (" ".join(str(rng.randrange(10 ** 9)) for _ in range(n)) for n in (20, 30, 40))
    docs = spark.createDataFrame([(1, one), (2, two), (3, one), (3, two), (3, new), (3, new + two)],
                                 "doc_id long, text string")
    rows = with_spans(docs, repeated_spans(docs)).collect()
    kept = sorted((r.doc_id, cut_spans(r.text.encode(), r.spans).decode()) for r in rows)
    assert kept == sorted([(1, one), (2, two), (3, ""), (3, ""), (3, new), (3, new)])


def test_common_anchors_have_many_different_pieces(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    line = word(200)
    # Made-up links: a few documents, but many different pieces that share an anchor.
    links = [" ".join(f"https://en.wikipedia.org/wiki/{word(40)}" for _ in range(100)) for _ in range(10)]
    found = {}
    for name, texts in (("links", links), ("line", [line] * 400)):
        rows = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
        shared = shared_anchors(rows, 50).checkpoint()
        assert shared.filter("pieces > 50").count()
        found[name] = common_anchors(rows, shared, 50, 50).count()
    assert found["links"] and not found["line"]


def test_near_copies_get_buckets_for_all_their_pieces(spark):
    rng = random.Random(7)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]
    texts = []
    for i in range(1500):                   # near copies: each has some words of its own
        own = list(words)
        for _ in range(30):
            own[rng.randrange(len(own))] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(own).encode())
    rows = spark.createDataFrame([(t,) for t in texts], "text binary")
    shared = shared_anchors(rows, 50).checkpoint()
    known = {r.anchor for r in shared.collect()}
    pieces = set()
    for t in texts:
        anchor, first, end = anchors(np.frombuffer(t, np.uint8), 50)
        pieces |= {t[a:b + 49] for h, a, b in zip(anchor.view(np.int64).tolist(), first, end) if h in known}
    seen = build_bloom(shared, "anchor", len(known))
    size = sum(map(len, pieces))
    assert size > 3 * BUCKET_BYTES
    assert count_buckets(rows, shared, seen, 50, 0) >= size // BUCKET_BYTES


def test_shards_are_a_permutation_in_equal_parts(docs, nothing, tmp_root):
    got = shuffle_into_shards(docs, 4, f"{tmp_root}/a", seed=1, bucket_bytes=5_000).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted((i, t) for i, t, *_ in corpus())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shuffle_into_shards(docs.repartition(7), 4, f"{tmp_root}/b", seed=1, bucket_bytes=5_000)
    place = lambda rows: {r.doc_id: (r.shard, r.slot) for r in rows}
    assert place(again.collect()) == place(got)
    assert shuffle_into_shards(nothing, 4, f"{tmp_root}/c").count() == 0


def test_mix_meets_targets_and_limits(spark, nothing):
    sizes = {"a": 1000, "b": 4000, None: 2000}            # weights 3, 1, 2; limits twice the size
    rows = [(i, "x " * 10, s, None) for s, n in sizes.items() for i in range(n // 10)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, cyclic_weights(docs, [3, 1, 2]), word_count(), share=1.5).collect()
    # 10500 words: a stops at 2000, then null at 4000 of the rest, and b takes what is left.
    targets = {r.source: r.target for r in mixed}
    assert targets == pytest.approx({"a": 2000, None: 4000, "b": 4500})
    for source, target in targets.items():
        taken = sum(r.copies * r.size for r in mixed if r.source == source)
        assert abs(taken - target) <= 10
    assert max(r.copies for r in mixed) <= 2
    assert mix_sources(nothing, cyclic_weights(nothing, [1]), word_count()).count() == 0


def labelled(spark):
    """Made-up good and bad texts; the bad ones are full of symbols."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        words = [f"{chr(97 + rng.randrange(26))}{rng.randrange(999)}" for _ in range(rng.randrange(60, 200))]
        rows.append((i, " ".join(w + "***" * bad for w in words), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_rules_keep_good_documents_and_count_by_definition(spark, docs):
    rows = labelled(spark)
    rules = learn_rules(rows, rows)
    wrong = judge(rows, rules).filter(F.col("kept") != (F.col("quality") == 1)).count()
    assert wrong <= 6
    got = {r.doc_id: r for r in judge(docs, rules).collect()}
    assert (got[5].n_words, got[5].base_failed, got[5].kept) == (0, True, False)       # null text
    assert got[10].n_words == 2                                  # a no-break space belongs to its word
    assert got[11].n_repeat_words == 100 and got[11].base_failed
    assert document_stats("a b\n\nx #\na b\nb a b")[0] == [9, 9, 1, 1, 0]
    assert document_stats("a b c d a b c")[0][4] == 6


def test_trees_keep_monotone_constraints():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 2))
    y = (np.sin(9 * x[:, 0]) + x[:, 1] > 0.7).astype(float)
    trees = fit_trees(x, y, np.array([-1, 1]))
    line = np.linspace(0, 1, 200)
    for at in (0.1, 0.5, 0.9):
        assert (np.diff(trees.score(np.column_stack([line, np.full(200, at)]))) <= 1e-12).all()
        assert (np.diff(trees.score(np.column_stack([np.full(200, at), line]))) >= -1e-12).all()
    free = fit_trees(x, y, np.array([0, 0]))
    assert ((free.score(x) > 0.5) == y).mean() > 0.95
