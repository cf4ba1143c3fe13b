"""Lexical search and token alignment against brute force."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from rows import ODD_TEXTS, odd_table, prose, table

from cartwise.llm import lexical_search, token_alignment

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _search(docs, items, k):
    rows = [(r.doc_id, Counter(_terms(r.text))) for r in docs.collect()]
    rows = [(i, own, sum(own.values())) for i, own in rows if own]
    n_docs, n_terms = len(rows), sum(n for *_, n in rows)
    df = Counter(t for _, own, _ in rows for t in own)
    texts = defaultdict(set)
    for r in items.collect():
        texts[r.item_id].update(_terms(r.text))
    expected = set()
    for item, terms in texts.items():
        scores = []
        for i, own, n in rows:
            m = 50 + 50 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * m)) for t in terms if own[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        expected |= {(item, r + 1, None if null else i, -s) for r, (s, null, i) in enumerate(sorted(scores)[:k])}
    return expected


ITEMS = [(0, "The river and the stone"), (1, "bridge BRIDGE ha one"), (2, None), (3, ""), (4, "nowhere to be seen"),
         (5, "日本語 été don't"), (5, "house"), (None, "green light"), (6, "old"), (7, "across every morning water www")]


@pytest.mark.parametrize("tiles", [{}, {"doc_tile": 3, "item_tile": 2, "term_tile": 2}])
def test_search_matches_brute_force(spark, tiles):
    docs = odd_table(spark)
    items = spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id LONG, text STRING, score STRING")
    for k in (1, 4, 100):
        found = [tuple(r) for r in lexical_search.search(docs, items, k, **tiles).collect()]
        assert len(found) == len(set((i, r) for i, r, *_ in found))
        assert set(found) == _search(docs, items, k)
    by_passes = lexical_search.search(docs, items, 4, items_per_pass=3, **tiles).collect()
    assert set(map(tuple, by_passes)) == _search(docs, items, 4)


def test_equal_scores_are_ranked_by_doc_id(spark):
    docs = table(spark, ["stone bridge"] * 40 + ["stone"] * 3 + ["other words"] * 60).repartition(7)
    items = spark.createDataFrame([(1, "bridge")], "item_id LONG, text STRING")
    found = lexical_search.search(docs, items, 5, doc_tile=4).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [0, 1, 2, 3, 4] and len({r.score for r in found}) == 1


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id LONG, text STRING")
    assert lexical_search.search(table(spark, []), items).count() == 0
    assert lexical_search.search(table(spark, [None, " - "]), items).count() == 0
    assert lexical_search.search(odd_table(spark), items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


# Made up for the tests: runs of spaces and line ends, marks that stand for spaces, strings of special tokens.
TEXTS = ODD_TEXTS + ["a  b   c", " \n a", "a \n  b\n\n c ", "end ", "x▁y", "<s> a </s><unk> <0x41>", "\x00 \x1f b",
                     "naïve  café olé 　x", "a  b", "..!?  ;;", "\t\t", "𝒳𝒴 🙂🙂 ok", "1234567 89,5%"]


def _alignments(texts, vocabularies):
    """Per text, its tokens' ends on both sides, taken from whole encodings, and the groups between shared ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                 else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            yield [], []
            continue
        spans = []
        for ids, raw in ((ids_a, raw_a), (ids_b, raw_b)):
            ends = [0]
            for piece in raw:
                ends.append(ends[-1] + len(piece))
            spans.append(list(zip(ids, ends, ends[1:])))
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [tuple([i for i, s, e in side if low <= s and e <= high] for side in spans)
                  for low, high in zip([0] + cuts, cuts)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        yield groups, links


def test_alignment_matches_brute_force(spark, vocabularies):
    texts = [t for t in TEXTS if len(t or "") < 5000] + [prose(i, 30) for i in range(8)] + [prose(2, 30)]
    docs = table(spark, texts)
    expected_groups, links = zip(*_alignments(texts, vocabularies))
    held = Counter(pair for own in links for pair in set(own))
    top = defaultdict(int)
    for (i, _), n in held.items():
        top[i] = max(top[i], n)
    found = {r.doc_id: r for r in token_alignment.alignment(docs, *vocabularies).collect()}
    assert len(found) == len(texts)
    for i, (groups, own) in enumerate(zip(expected_groups, links)):
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(found[i]) == (
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own),
            sum(held[p] == top[p[0]] for p in own), sum(held[p] for p in own),
            hashlib.sha256(line.encode()).hexdigest() if groups else ""), texts[i]
    assert found[texts.index("x▁y")].n_a == 0


def test_alignment_of_odd_and_empty_tables(spark, vocabularies):
    docs = odd_table(spark)
    found = token_alignment.alignment(docs, *vocabularies)
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in docs.collect())
    assert token_alignment.alignment(docs.limit(0), *vocabularies).count() == 0


def test_links_join_a_large_pair_table_by_shuffle(spark, vocabularies, monkeypatch):
    docs = odd_table(spark)
    small = token_alignment.alignment(docs, *vocabularies).collect()
    monkeypatch.setattr("cartwise.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("cartwise.operators.joins.ROWS_PER_TASK", 5)
    assert Counter(token_alignment.alignment(docs, *vocabularies).collect()) == Counter(small)
