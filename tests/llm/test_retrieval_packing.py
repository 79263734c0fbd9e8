"""Packing by retrieval: exact round trips, and scores against the written-out BM25 formula."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from modelpoints.llm import byte_encoder, retrieval_packing, token_files


@pytest.fixture(scope="module")
def ranks():
    return token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def _texts():
    """Made-up texts, many with unusual white space."""
    rng = random.Random(8)
    parts = ["It's", "ways", "Größe", "日本", "42", "!?", "a", "we'll", "<|endoftext|>", " x", "\x1c", "🙂"]
    gaps = [" "] * 12 + ["  ", "\n", " \n", "\n ", "\n\n", "\t", "   "]
    made = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    return made + ["", " ", "\n", "word " * 3000, " lead", "trail "]


def test_ids_equal_the_tokenizers_library(ranks, tokenizer):
    encoder = byte_encoder.byte_encoder(ranks)
    for text in _texts():
        ids = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoder_keeps_nothing_of_new_words(ranks):
    """Corpora never run out of new words; remembering them costs more than encoding them."""
    encoder = byte_encoder.byte_encoder(ranks)
    encoder.encode("made up")
    tracemalloc.start()
    try:
        for i in range(200):
            encoder.encode(" ".join(f"w{i}x{j}" for j in range(100)))
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()


def test_scores_follow_the_formula():
    rng = random.Random(2)
    docs = [np.array([rng.randint(0, 30) ** 2 % 40 for _ in range(rng.randint(1, 60))]) for _ in range(25)]
    held = Counter(t for d in docs for t in set(d.tolist()))
    rarity = np.array([max(math.log((25 - held[t] + 0.5) / (held[t] + 0.5)), 0) for t in range(40)])
    mean = sum(map(len, docs)) / 25
    index = retrieval_packing.ShardIndex(docs, rarity, mean)
    for doc in range(25):
        for other, score in enumerate(index.scores(doc)):
            counts = Counter(docs[other].tolist())
            expected = sum(
                rarity[t] * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * len(docs[other]) / mean))
                for t in set(docs[doc].tolist())
            )
            assert score == pytest.approx(expected)


def test_nearest_documents_fill_a_sequence():
    groups = [np.arange(10) + 10 * (i % 3) for i in range(12)]
    index = retrieval_packing.ShardIndex(groups, np.ones(30), 10)
    by_sequence = defaultdict(set)
    for doc, _, _, sequence, _ in retrieval_packing.packed(index, 40):
        by_sequence[sequence].add(doc % 3)
    assert sorted(map(tuple, by_sequence.values())) == [(0,), (1,), (2,)]


def test_every_id_lies_in_one_piece(spark, ranks, tokenizer):
    texts = [(i, t, "x") for i, t in enumerate(_texts())]
    rows = texts + [(None, "no id", "x"), (9000, None, "x"), texts[3], texts[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = retrieval_packing.pack_by_retrieval(docs, ranks, window=64).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] > 0 and len(p["ids"]) == 4 * p["length"]
        of_doc[p["doc_id"]].append(p)
        of_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    by_id = {r[0]: r[1] for r in rows}
    assert set(of_doc) == set(by_id)
    for doc_id, found in of_doc.items():
        ids = tokenizer.encode(by_id[doc_id] or "", add_special_tokens=False).ids + [0]
        copies = sum(r[0] == doc_id for r in rows)
        assert sum(p["length"] for p in found) == copies * len(ids)
        for p in found:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert np.frombuffer(p["ids"], "<u4").tolist() == part and p["doc_tokens"] == len(ids)
    short = 0
    for parts in of_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        short += sum(n for _, n in parts) < 64
    assert short <= 8 + len(rows) // retrieval_packing.SHARD_DOCS
    assert retrieval_packing.pack_by_retrieval(docs.limit(0), ranks).collect() == []
