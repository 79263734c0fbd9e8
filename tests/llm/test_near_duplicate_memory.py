"""What a Python worker holds while it hashes texts for the near-duplicate search."""

from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa

from modelpoints.llm import order_minhash, token_files


def _batch():
    """250 made-up texts of about 16,000 bytes."""
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6):06}" for _ in range(2000)) for _ in range(250)]
    return pa.RecordBatch.from_pydict({"node": [str(i) for i in range(250)], "text": texts})


def test_long_texts_are_hashed_in_small_slices():
    batch = _batch()
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in order_minhash._sketches(iter([batch])))
        assert rows == 250 and tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_encoder_of_an_earlier_job_is_let_go():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.word_encoder(token_files.read_tokenizer(path)).encode("made up")
    list(order_minhash._sketches(iter([_batch().slice(0, 1)])))
    assert token_files.word_encoder.cache_info().currsize == 0
