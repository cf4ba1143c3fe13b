"""Removal of repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest
from rows import odd_table, prose, table

from cartwise.llm import substring_dedup


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _brute(rows, window):
    """Every window is looked up among all windows that start earlier; rows that share a doc_id come together."""
    place = {i: n for n, i in enumerate(sorted({r.doc_id for r in rows}, key=lambda i: (i is None, i)))}
    first = {}
    for r in rows:
        words = _words(r.text)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, (place[r.doc_id], i)), (place[r.doc_id], i))
    expected = Counter()
    for r in rows:
        words, gone, own = _words(r.text), set(), set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if first[key][0] < place[r.doc_id] or key in own:
                gone.update(range(i, i + window))
            own.add(key)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[r.doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    return expected


def _found(docs, window):
    return Counter(tuple(r)[:4] for r in substring_dedup.remove_repeats(docs, window).collect())


def _mixed_texts():
    """Prose with passages copied at any offset, also inside one text, and whole copies."""
    draw, texts = random.Random(5), []
    passages = [prose(100 + i, draw.randint(15, 60)) for i in range(6)]
    for i in range(40):
        parts = [prose(i, draw.randint(0, 30))]
        for _ in range(draw.choice([0, 1, 2, 3])):
            words = draw.choice(passages).split()
            start = draw.randint(0, 10)
            parts += [" ".join(words[start:start + draw.randint(10, 60)]), prose(draw.randint(0, 10 ** 6), draw.randint(0, 25))]
        texts.append("\n".join(parts))
    return texts + texts[:5] + [texts[3].replace(" ", "\t")]


@pytest.mark.parametrize("window", [20, 7])
def test_matches_brute_force(spark, window):
    docs = table(spark, _mixed_texts()).repartition(5)
    assert _found(docs, window) == _brute(docs.collect(), window)


def test_odd_rows(spark):
    docs = odd_table(spark)
    assert _found(docs, 20) == _brute(docs.collect(), 20)
    assert _found(docs.limit(0), 20) == Counter()


def test_large_tables_join_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr("cartwise.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("cartwise.operators.joins.ROWS_PER_TASK", 2)
    docs = table(spark, _mixed_texts())
    assert _found(docs, 20) == _brute(docs.collect(), 20)


def test_kept_words(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = table(spark, [f"a {passage} b", f"c  d {passage}\ne", f"{passage[:-3]} f", passage])
    kept = {r.doc_id: r.kept for r in substring_dedup.remove_repeats(docs).collect()}
    assert kept == {0: None, 1: "c d e", 2: None, 3: ""}
