"""Exact and near deduplication against brute force on small tables with odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rows import ODD_TEXTS, odd_table, prose, table

from cartwise.llm import components as components_module
from cartwise.llm import exact_dedup, simhash
from cartwise.llm.components import components


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _smallest(ids):
    return min((i for i in ids if i is not None), default=None)


def test_find_copies_matches_brute_force(spark):
    docs = odd_table(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[_normal(r.text)].append(r.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = _smallest(ids)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.find_copies(docs).collect())) == expected


def test_hot_texts_are_split_and_combined(spark, monkeypatch):
    docs = table(spark, ["hot text"] * 300 + ["hot\ttext"] * 300 + [prose(i, 5) for i in range(50)])
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", 0.01)
    found = exact_dedup.find_copies(docs).where("group_size = 600")
    assert found.count() == 600 and [r.doc_id for r in found.where("kept").collect()] == [0]


def test_different_texts_with_one_digest_stop_the_job(spark):
    def weak(body):
        return F.substring(body, 1, 3)

    _, groups = exact_dedup.text_groups(table(spark, ["same start", "same end", "other"]), digest=weak)
    with pytest.raises(PySparkException, match="share the digest"):
        groups.collect()


def test_drop_copies_keeps_one_row_of_each_text(spark):
    docs = odd_table(spark)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(_normal(r.text) for r in kept.collect()) == Counter({_normal(r.text) for r in docs.collect()})


def test_empty_table(spark):
    docs = table(spark, [])
    assert exact_dedup.find_copies(docs).count() == exact_dedup.drop_copies(docs).count() == 0
    assert simhash.near_groups(docs).count() == simhash.drop_near_copies(docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (1, 0), (0, 1)]
    random.Random(1).shuffle(links)
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def _fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in ODD_TEXTS + [prose(7, 300).upper(), "ÉTÉ ÉTÉ a b c"]:
        assert simhash.simhash(text or "", 4) % (1 << 64) == _fingerprint(text)


def _groups(prints, max_bits):
    """Union-find over all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("crowd", [64, 3, 1])
def test_links_join_what_all_pairs_join(spark, crowd):
    draw, prints = random.Random(3), []
    for _ in range(12):  # drifting copies: neighbours within 1 to 6 bits, in one half or in both
        fp = draw.getrandbits(64)
        for _ in range(draw.choice([1, 4, 9])):
            prints.append(fp)
            for bit in draw.sample(range(draw.choice([32, 64])), draw.randint(1, 6)):
                fp ^= 1 << bit
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp LONG"), 4, crowd)
    roots = {r.node: r.root for r in components(links).collect()}
    expected = _groups(prints, 4)
    found = [roots.get(p, p) for p in signed]
    assert len(set(zip(expected, found))) == len(set(expected)) == len(set(found))


def test_near_groups_take_the_smallest_id(spark):
    docs = odd_table(spark)
    rows = docs.collect()
    groups = defaultdict(list)
    for r, root in zip(rows, _groups([_fingerprint(r.text) for r in rows], 4)):
        groups[root].append(r.doc_id)
    expected = Counter((i, _smallest(ids)) for ids in groups.values() for i in ids)
    found = simhash.near_groups(docs)
    assert Counter((r.doc_id, r.component_id) for r in found.collect()) == expected
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {keep for _, keep in expected}


def _static_joins(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exploded_fingerprints_are_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(simhash, "settled", lambda df: plans.append(_static_joins(df)) or df)
    prints = spark.range(100).selectExpr("id * 7919 AS fp")
    plans.append(_static_joins(simhash.near_links(prints)))
    assert len(plans) == 2 and not any("BroadcastHashJoin" in p for p in plans)


def test_component_rounds_do_not_broadcast_nodes(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(50)], "a LONG, b LONG")
    assert "BroadcastHashJoin" not in _static_joins(components_module._hang(links))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 51)}
