"""Byte-pair encoding in linear time, by longest matches and backtracking.

An Aho-Corasick automaton over the vocabulary finds the longest token at each
place of a word. The encoder takes it if it can stand after the token before
it, else the next shorter one, and steps back when none fits. Two tokens can
stand side by side when no merge rule would have joined them earlier; a table
remembers the answers. This gives the same tokens as applying the merge rules
in order. Decoding reads token texts from one buffer by an offset table.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.words import WordMemory, slices

_NEVER = 1 << 62
# White space by Unicode's definition. str.split() also cuts at four control characters.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder for a byte-level BPE vocabulary whose words end in a suffix.

    `tokenizer_json` is the tokenizer's file as text. It must lower-case, drop
    white space and cut words by a pattern, as its normalizer and first
    pre-tokenizer state.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

        texts = {i: t for t, i in (vocab | self.special).items()}
        self.token_text = "".join(texts.get(i, "") for i in range(max(texts) + 1))
        self.token_offset = np.cumsum([0, *(len(texts.get(i, "")) for i in range(max(texts) + 1))]).tolist()

        # Merge rules: the rank of each pair, and for each merged token its rank and two halves.
        self.pair_rank, self.rank, self.halves = {}, dict.fromkeys(vocab.values(), -1), {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            halves, merged = (vocab[left], vocab[right]), vocab[left + right]
            self.pair_rank[halves] = self.rank[merged] = rank
            self.halves[merged] = halves

        # Tokens as text over one character per byte; a further character marks the end of a word.
        byte_of, self.end = byte_characters(), chr(256)
        self.size, forms = {}, {}
        for text, token in vocab.items():
            body, ends = (text[:-len(suffix)], self.end) if text.endswith(suffix) and text != suffix else (text, "")
            if text not in self.special and self._stands_alone(token):
                forms["".join(chr(byte_of[c]) for c in body) + ends] = token
        self.automaton = ahocorasick.Automaton()
        for form, token in forms.items():
            self.size[token] = len(form)
            self.automaton.add_word(form, token)
        self.automaton.make_automaton()
        self.shorter = {token: next((forms[form[:n]] for n in range(len(form) - 1, 0, -1) if form[:n] in forms), None)
                        for form, token in forms.items()}
        self.fits: dict[tuple[int, int], bool] = {}

    def _stands_alone(self, token: int) -> bool:
        """Whether merging the token's own text gives the token."""
        halves = self.halves.get(token)
        return halves is None or (self._stands_alone(halves[0]) and self._stands_alone(halves[1])
                                  and self._apart(*halves, self.rank[token]))

    def _apart(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge rule of a rank below `before` joins two tokens across their border.

        Goes back in time: undoes the later of the two tokens' merges again and
        again, and looks for a rule that joins the parts then at the border.
        Among equal rules the one further left applies first.
        """
        while True:
            if self.pair_rank.get((left, right), _NEVER) < before:
                return False
            if self.rank[left] == self.rank[right] == -1:
                return True
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            else:
                before, right = self.rank[right] + 1, self.halves[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one word piece."""
        form = piece.encode().decode("latin-1") + self.end
        longest: list[int | None] = [None] * len(form)
        for last, token in self.automaton.iter(form):
            longest[last + 1 - self.size[token]] = token  # later matches at a place are longer
        found: list[int] = []
        place, token, closed = 0, longest[0], bytearray(len(form) + 1)
        while place < len(form):
            while token is not None:
                if not closed[place + self.size[token]]:
                    if not found:
                        break
                    pair = (found[-1], token)
                    fits = self.fits.get(pair)
                    if fits is None:
                        fits = self.fits[pair] = self._apart(*pair)
                    if fits:
                        break
                token = self.shorter[token]
            if token is None:
                closed[place] = 1
                token = found.pop()
                place -= self.size[token]
                token = self.shorter[token]
            else:
                found.append(token)
                place += self.size[token]
                token = longest[place] if place < len(form) else None
        return found

    def pieces(self, word: str) -> list[str]:
        """The pieces of a text without white space, which are encoded each for itself."""
        # Capital sigma becomes the plain small letter, wherever it stands.
        return self.pattern.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by single spaces."""
        text, at = self.token_text, self.token_offset
        return " ".join([text[at[i]:at[i + 1]] for i in ids])


def split_white_space(text: str) -> list[str]:
    return [w for w in _WHITE_SPACE.split(text) if w] if _CONTROL_SPACE.search(text) else text.split()


@lru_cache(maxsize=1)
def _reader(tokenizer_json: str):
    """A function from a text to (decimal ids, their number, decoded text) of each of its words.

    Each Python worker makes it once and keeps it for its later tasks.
    """
    bpe = WordBpe(tokenizer_json)

    def encode_pieces(pieces: list[str]) -> list[tuple[str, int, str]]:
        if len(bpe.fits) > 1_000_000:
            bpe.fits.clear()
        found = map(bpe.encode_piece, pieces)
        return [(" ".join(map(str, ids)), len(ids), bpe.decode(ids)) for ids in found]

    # Words differ by capitals and punctuation more often than by their pieces.
    piece_memory = WordMemory(encode_pieces, limit=300_000, limit_chars=4_000_000)

    def joined(parts: list[tuple[str, int, str]]) -> tuple[str, int, str]:
        if len(parts) == 1:
            return parts[0]
        return " ".join([p[0] for p in parts]), sum([p[1] for p in parts]), " ".join([p[2] for p in parts])

    def encode(words: list[str]) -> list[tuple[str, int, str]]:
        cut = list(map(bpe.pieces, words))
        piece_memory.learn([piece for pieces in cut for piece in pieces])
        return [joined([piece_memory[piece] for piece in pieces]) for pieces in cut]

    memory = WordMemory(encode, limit_chars=8_000_000)
    special = {name: (str(token), 1, name) for name, token in bpe.special.items()}

    def known(text: str) -> list[tuple[str, int, str]]:
        words = split_white_space(text)
        memory.learn(words)
        return list(map(memory.__getitem__, words))

    def parts(text: str) -> list[tuple[str, int, str]]:
        if not any(name in text for name in special):
            return known(text)
        return [part for cut in bpe.special_pattern.split(text)
                for part in ([special[cut]] if cut in special else known(cut))]

    return parts


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    One row per row of `docs`: its id, n_tokens, ids_sha256 (of the decimal ids
    joined by one space) and decoded_sha256, as lowercase hex. A null text
    counts as empty and gives no tokens. Other columns play no part.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _reader(source.value)
        for batch in slices(batches, 4_000_000):
            rows = []
            for text in batch.column(1).to_pylist():
                known = [p for p in parts(text) if p[1]]
                ids, counts, decoded = zip(*known) if known else ((), (), ())
                rows.append((sum(counts), hashlib.sha256(" ".join(ids).encode()).hexdigest(),
                             hashlib.sha256(" ".join(decoded).encode()).hexdigest()))
            n, ids_hex, decoded_hex = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_hex), pa.array(decoded_hex)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
