"""The tree of joins gives the ids of one plain call, and decodes to the text."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from flowmetrics.llm.bpe import SPLIT_PATTERN, TreeEncoder, decode_tokens, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def made_up_texts():
    rng = random.Random(1)
    parts = ["hello", "World's", " ", "  ", "\n", "\t", " \n ", "don't", "1234", "été", "日本語", "!!!", "…", "🎉", " ",
             "\x1c", "\x85", " ", "a" * 40, "x'll", "'", "\r\n", "é"]
    return ["", " ", "a" * 900, " " * 900, "'s" * 300] + [
        "".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(300)]


def test_joins_give_the_ids_of_the_whole_text(ranks):
    merges = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines() if x)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    for leaf in (5, 37):
        encoder = TreeEncoder(ranks, leaf=leaf, window=2)
        for text in made_up_texts():
            ids = encoder.encode(text)
            assert ids.tolist() == plain.encode_ordinary(text)
            assert encoder.decode(ids) == text.encode()


def test_round_trip_of_a_table(spark, ranks):
    rows = [(i, t) for i, t in enumerate(made_up_texts())] + [(900, None), (None, "x"), (3, "twice"), (3, "twice")]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), ranks)
    got = decode_tokens(encoded.withColumn("decoded", F.lit(1)), ranks).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in got) == sorted((str(i), (t or "").encode()) for i, t in rows)
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in got)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
