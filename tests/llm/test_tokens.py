import os
import random

import pytest
from tokenizers import Tokenizer

from meterbook.llm.tokens import encode, token_counts


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chunks_give_the_tokens_of_the_whole(file):
    tokenizer, chance = Tokenizer.from_file(file), random.Random(5)
    parts = ["a", "word ", " ", "  ", "\n", "<|endoftext|>", "'s", "é", "12", "!?", "中"]
    texts = ["".join(chance.choice(parts) for _ in range(700)) for _ in range(60)] + ["x" * 2000, " " * 900 + "y", "<|endoftext|>" * 90]
    for text in texts:
        for chunk, overlap in ((61, 7), (200, 20), (500, 64)):
            assert encode(tokenizer, text, chunk, overlap) == tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_of_odd_rows(spark, file):
    texts = ["Hello, wörld", None, "", "<|endoftext|> ends", "long text " * 20000]
    docs = spark.createDataFrame([(k % 4, t, 7) for k, t in enumerate(texts)] + [(None, "x", 7)], "doc_id int, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(file)
    expected = [(k % 4, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for k, t in enumerate(texts)] + [(None, 1, 1)]
    assert sorted(map(tuple, token_counts(docs, file, chunk_chars=1000).collect()), key=str) == sorted(expected, key=str)
    assert token_counts(docs.limit(0), file).collect() == []
