"""Tokenizers against their libraries, file round trips, and mixing against its targets."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from conftest import data_dir
from rows import  prose, table

from cartwise.llm import mixing, token_files
from cartwise.llm.text import word_count


def test_grammar_round_trip_and_random_access():
    draw = np.random.default_rng(2)
    for ids in ([], [5], [7] * 5001, np.r_[draw.integers(0, 9, 20_000), [2, 2]], draw.integers(0, 50_000, 3000)):
        ids = np.array(ids, dtype=np.uint32)
        pairs, symbols = token_files.compress(ids)
        grammar = token_files.Grammar(pairs.tobytes(), token_files.rule_lengths(pairs).tobytes())
        assert np.array_equal(grammar.expand(symbols), ids)
        for first in draw.integers(0, max(1, len(ids)), 20):
            last = min(len(ids), first + 37)
            if first < last:
                assert np.array_equal(grammar.tokens(symbols, first, last), ids[first:last])
    assert len(symbols) <= len(ids)


def test_grammar_leaves_no_frequent_pair():
    ids = np.random.default_rng(4).zipf(1.3, 60_000).clip(3, 40_000).astype(np.uint32)
    ids[::500] = token_files.END
    pairs, symbols = token_files.compress(np.r_[ids, np.full(5000, 7, np.uint32)])
    counts = Counter(p for p in zip(symbols.tolist(), symbols[1:].tolist()) if token_files.END not in p)
    assert len(pairs) and max(counts.values()) < token_files.LEAST_COUNT


def test_targets_share_out_what_full_sources_leave(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 0, 5.0)],
                                    "source STRING, source_size LONG, weight DOUBLE")
    targets = {r.source: r.target for r in mixing.source_targets(sources, 1.5, 2).collect()}
    assert targets == pytest.approx({"a": 200, "b": 500 / 3, "c": 250 / 3, "d": 0})
    assert {r.target for r in mixing.source_targets(sources, 3, 2).collect()} == {200, 0}


def test_schedules_shape_the_run(spark):
    docs = table(spark, [prose(i, 20) for i in range(3000)], sources=("early", "late"))
    plan = mixing.by_source({"early": (2, 0), "late": (0, 2)})
    mixed = mixing.mixed_documents(docs, word_count("text"), plan, share=1.0)
    assert mixed.columns == docs.columns
    order = [r.source for r in mixed.collect()]
    # Of a source whose weight falls from 2 to 0, three quarters are used in the first half.
    first = Counter(order[:len(order) // 2])
    assert len(order) == 3000 and first["early"] / 1500 == pytest.approx(0.75, abs=0.03)
    assert mixing.mixed_documents(docs.where("false"), word_count("text"), mixing.by_source({})).count() == 0


def test_pipeline_stages_pass_on_documents(spark):
    import corpus_pipeline
    base = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    result, sizes = corpus_pipeline.run(spark, base), defaultdict(int)
    for r in result.collect():
        sizes[r.doc_id] += 1
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert 0 < len(sizes) < docs.count() and max(sizes.values()) == 2
