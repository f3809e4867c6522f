import itertools
import random

import xxhash

from strata.llm.components import connected_components
from strata.llm.simhash import covering_masks, fingerprint, links_within, near_duplicates
from pyspark.sql import functions as F


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over fingerprints within three bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return group


def test_any_three_bits_are_hidden_by_some_mask():
    masks = [m & (2**64 - 1) for m in covering_masks(3)]
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        assert any(not m & sum(1 << b for b in bits) for m in masks)


def test_groups_match_brute_force(spark):
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(4000)}" for _ in range(600)]
    texts = [None, "", " \n", "Ä b", "ä b", "One two", "one\ttwo", "one two three", "x y z"]
    for _ in range(60):
        words = list(base)
        for _ in range(rnd.randrange(6)):
            words[rnd.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{rnd.randrange(4000)}" for _ in range(50)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], "doc_id long, text string, print string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_large_bucket_loses_no_link(spark):
    rnd = random.Random(9)
    center = rnd.getrandbits(63)
    prints = {center}
    while len(prints) < 1500:  # a dense cloud: buckets are larger than one block
        p = center
        for _ in range(rnd.choice((2, 3, 4, 5, 9))):
            p ^= 1 << rnd.randrange(63)
        prints.add(p)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    from strata.session import new_run_folder
    got = {r.node: r.component for r in connected_components(links_within(table, 3), new_run_folder(spark, "test")).collect()}
    want = plain_groups({p: p for p in prints})
    assert {p: got.get(p, p) for p in prints} == want


def test_long_chain_is_one_component(spark):
    from strata.session import new_run_folder
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(500, 501), (7, 7)], "a long, b long")
    got = connected_components(edges, new_run_folder(spark, "test")).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {(r.component, r.n) for r in got} == {(0, 200), (500, 2)}


def test_empty_and_null_keys(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "zz")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4)]


def test_long_text_matches_itself():
    text = "alpha beta gamma delta " * 20_000
    assert fingerprint(text) & (2**64 - 1) == plain_fingerprint(text)
