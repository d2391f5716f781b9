"""Token tables and word-level BPE against the tokenizers library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from podium.llm import token_table, word_bpe
from podium.llm.words import FrequentWords, RecentWords
from podium.session import new_job_dir

TEXTS = ["", None, "Hello  world,\n\n it's 12 o'clock", "ÀÉ ΣΑΣ ß x　y\x1cz", "a<|endoftext|> b<|startoftext|>",
         "naïve 日本語 👍🏽 é", "word " * 3000, "x" * 5000, "   ", "\ttabs\tand   runs   ", "Hello  world,\n\n it's 12 o'clock"]


def _source(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


def _docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i * 3, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, shard int")


def test_written_token_table_holds_the_library_ids_in_order(spark):
    source = _source("byte_bpe_50k.json")
    path = new_job_dir(spark, "tokens")
    token_table.write_token_table(_docs(spark, TEXTS), source, path)
    tokenizer, start = Tokenizer.from_str(source), 0
    rows = (token_table.read_token_table(spark, path)
            .withColumn("crc", token_table.ids_crc32("token_ids")).orderBy("doc_id").collect())
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_backtracking_gives_the_library_tokens_and_text(spark):
    source = _source("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rows = word_bpe.encode_and_decode(_docs(spark, TEXTS), source).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row, text in zip(rows, TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids), text
        assert row.ids_sha256 == digest(" ".join(map(str, ids))), text
        assert row.decoded_sha256 == digest(tokenizer.decode(ids, skip_special_tokens=False)), text


def test_empty_tables(spark):
    none = _docs(spark, TEXTS).limit(0)
    assert word_bpe.encode_and_decode(none, _source("word_bpe_49k.json")).count() == 0
    path = new_job_dir(spark, "tokens")
    token_table.write_token_table(none, _source("byte_bpe_50k.json"), path)
    assert token_table.read_token_table(spark, path).count() == 0


def test_frequent_words_are_encoded_once():
    asked = []
    memory = FrequentWords(lambda words: asked.extend(words) or [w.upper() for w in words], limit=3, limit_chars=1000)
    for i in range(50):
        memory.learn(["often", f"once{i}", f"once{i}"])
        assert memory["often"] == "OFTEN" and memory[f"once{i}"] == f"ONCE{i}"
        assert len(memory) + len(memory.earlier) <= 10
    assert asked.count("often") == 1 and len(asked) == 51


def test_recent_words_are_encoded_once_and_bounded():
    asked = []

    def encode(words):
        asked.extend(words.to_pylist())
        return pc.utf8_upper(words)

    memory = RecentWords(encode, limit=4, limit_chars=1000)
    for i in range(20):
        assert memory.lookup(pa.array([f"once{i}", "often"])).to_pylist() == [f"ONCE{i}", "OFTEN"]
        assert len(memory.words) == len(memory.encoded) <= 4
    assert asked.count("often") == 1 and len(asked) == 21
    assert memory.lookup(pa.array([], pa.string())).to_pylist() == []


def test_words_cut_into_parts_keep_the_library_ids():
    source, draw = _source("byte_bpe_50k.json"), random.Random(5)
    # Made-up texts of pieces around which a cut could change the ids.
    pieces = ["the", "End", "é", "'s", "'", "'ll", ".", ",\n", "\n", "\n\n", " ", " ", " ", "  ", "\t", "12", "_", "ß", "日本", "\u00a0",
              "\u3000", "\x1c", "\x85", "\u2028", "e\u0301", "½", "-", "<|endoftext|>", "<|", "\r\n", "\x0b", "@", "×"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(20_000)]
    tokenizer, encode = Tokenizer.from_str(source), token_table.encoder(source, 0)
    for start in range(0, len(texts), 5000):
        some = texts[start:start + 5000]
        expected = [e.ids + [0] for e in tokenizer.encode_batch(some, add_special_tokens=False)]
        for text, found, ids in zip(some, encode(pa.array(some)).to_pylist(), expected):
            assert found == ids, repr(text)
