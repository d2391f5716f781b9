"""Alignment of two tokenizers against a search over all token pairs."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from podium.llm import token_links
from podium.llm.token_links import align_tokens

TEXTS = ["", None, "Hello  world,\n\n it's 12 o'clock", "ÀÉ ΣΑΣ ß x　y\x1cz", "a<|endoftext|> b</s> <unk> <0x41>", " leading", "▁bar",
         "naïve 日本語 👍🏽 é", "word " * 300, "x" * 5000, "-" * 3001, "   ", "\ttabs\tand   runs   ", "Hello  world,\n\n it's 12 o'clock", "\0null\0"]


def _file(name, mode):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as file:
        return file.read()


def _unicode_to_byte():
    """The characters that byte-level vocabularies write for bytes: printable ones as they are, others from U+0100 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}


def _expected(texts):
    a_tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_tok.encode_special_tokens = True
    b_tok = sentencepiece.SentencePieceProcessor(model_proto=_file("piece_bpe_32k.model", "rb"))
    letters, rows, counts = _unicode_to_byte(), [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = a_tok.encode(raw.decode(), add_special_tokens=False).ids if text else []
        b = b_tok.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_tok.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_tok.id_to_piece(i)]]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            rows.append(([], [], "", [], 0))
            continue
        end_a, end_b = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes))
        links = [(x, y) for x, e in zip(a, end_a) for y, f in zip(b, end_b) if e == f]
        groups, start = [], 0
        for end in sorted({*end_a} & {*end_b}):
            inside = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
            groups.append(f"{inside(a, end_a)}|{inside(b, end_b)}")
            start = end
        spans = lambda ends: list(zip([0, *ends], ends))
        shared = sum(min(e, f) > max(s, t) for s, e in spans(end_a) for t, f in spans(end_b))
        rows.append((a, b, hashlib.sha256(";".join(groups).encode()).hexdigest(), links, shared))
        counts.update(links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return [(len(a), len(b), len(links), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest, shared)
            for a, b, digest, links, shared in rows]


def test_links_are_those_of_a_search_over_all_pairs(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, id string, links int")
    found = align_tokens(docs, _file("byte_bpe_50k.tiktoken", "r"), _file("piece_bpe_32k.model", "rb")).orderBy("doc_id").collect()
    for row, expected, text in zip(found, _expected(TEXTS), TEXTS, strict=True):
        assert tuple(row)[1:] == expected, text
    assert sum(r.n_links for r in found) > 1000


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(none, _file("byte_bpe_50k.tiktoken", "r"), _file("piece_bpe_32k.model", "rb")).count() == 0


def test_products_equal_dense_ones():
    rng = random.Random(2)
    def cut(n):
        ends = sorted({*rng.sample(range(1, n), n // 3), n})
        return np.diff([0, *ends])
    for _ in range(20):
        left, right = cut(60), cut(60)
        dense = lambda sizes: np.repeat(np.eye(len(sizes), dtype=int), sizes, axis=1)
        found, expected = token_links.overlaps(left, right), dense(left) @ dense(right).T
        rows, columns = found.entries()
        assert (expected[rows, columns] == found.counts).all() and len(rows) == (expected > 0).sum()
        common = np.intersect1d(np.cumsum(left), np.cumsum(right))
        group = lambda sizes: np.searchsorted(common, np.cumsum(sizes))
        rows, columns = token_links.shared_groups(left, right).entries()
        assert set(zip(rows.tolist(), columns.tolist())) == {
            (i, j) for i, g in enumerate(group(left)) for j, h in enumerate(group(right)) if g == h}
    # Entries out of order, and several that meet in one place.
    dense = np.array([[1, 0, 2], [0, 0, 0], [3, 1, 1]])
    as_sparse = lambda m: token_links.Sparse(np.r_[0, np.cumsum((m > 0).sum(1))], np.nonzero(m)[1], m[m > 0], m.shape[1])
    found = as_sparse(dense) @ as_sparse(dense).transposed()
    full = np.zeros((3, 3), int)
    full[found.entries()] = found.counts
    assert (full == dense @ dense.T).all()
