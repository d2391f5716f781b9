"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes of a text. A matrix of tokens by bytes, in
compressed sparse rows, says which bytes a token covers. Its product with the
other tokenizer's transposed matrix links tokens that overlap; links whose bytes
end together are counted over the corpus. Places where both tokenizers end a
token cut the text into groups, and the product of the matrices of tokens by
groups links tokens of one group.

Of two tokens that end together, one is the end of the other. So the corpus holds
no more kinds of links than both vocabularies have bytes, however large it is:
their counts fit in one broadcast table.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.words import slices
from podium.session import new_job_dir

# How byte-level vocabularies of this family split a text before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Sparse(NamedTuple):
    """A matrix in compressed sparse rows: row i has its columns and counts at first[i] to first[i + 1]."""

    first: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    width: int

    def transposed(self) -> Sparse:
        rows = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        order = slice(None) if (self.columns[1:] >= self.columns[:-1]).all() else np.argsort(self.columns, kind="stable")
        first = np.searchsorted(self.columns[order], np.arange(self.width + 1))
        return Sparse(first, rows[order], self.counts[order], len(self.first) - 1)

    def __matmul__(self, other: Sparse) -> Sparse:
        """Row by row: each entry adds the row of `other` that its column names."""
        start = other.first[self.columns]
        size = other.first[self.columns + 1] - start
        before = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(start - before, size)
        row = np.repeat(np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)), size)
        cell, count = row * other.width + other.columns[at], np.repeat(self.counts, size) * other.counts[at]
        if (cell[1:] < cell[:-1]).any():
            order = np.argsort(cell, kind="stable")
            cell, count = cell[order], count[order]
        new = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else cell
        row, column = np.divmod(cell[new], max(other.width, 1))
        return Sparse(np.searchsorted(row, np.arange(len(self.first))), column,
                      np.add.reduceat(count, new) if len(new) else count, other.width)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first)), self.columns


def by_bytes(sizes: np.ndarray) -> Sparse:
    """Tokens by the bytes they cover, from their sizes in bytes; the tokens follow one another."""
    first = np.r_[0, np.cumsum(sizes)]
    return Sparse(first, np.arange(first[-1]), np.ones(first[-1], np.int64), int(first[-1]))


def by_groups(ends: np.ndarray, common: np.ndarray) -> Sparse:
    """Tokens by the group they stand in, from where they end and where the groups end."""
    n = len(ends)
    return Sparse(np.arange(n + 1), np.searchsorted(common, ends), np.ones(n, np.int64), len(common))


def overlaps(left: np.ndarray, right: np.ndarray) -> Sparse:
    """How many bytes each token on the left shares with each on the right, from their sizes."""
    return by_bytes(left) @ by_bytes(right).transposed()


def shared_groups(left: np.ndarray, right: np.ndarray) -> Sparse:
    """The tokens on the right that stand in the same group as each token on the left."""
    left, right = np.cumsum(left), np.cumsum(right)
    common = np.intersect1d(left, right, assume_unique=True)
    return by_groups(left, common) @ by_groups(right, common).transposed()


@lru_cache(maxsize=1)
def _tokenizers(ranks: str, pieces: bytes):
    """Both encoders, with the bytes and sizes of their tokens. Each Python worker makes them once."""
    import sentencepiece
    import tiktoken

    known = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    left = tiktoken.Encoding("left", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    right = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    left_bytes = [b""] * (max(known.values()) + 1)
    for token, rank in known.items():
        left_bytes[rank] = token
    right_bytes = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else
                   right.id_to_piece(i).replace("▁", " ").encode() for i in range(right.get_piece_size())]
    sizes = tuple(np.array([len(t) for t in tokens]) for tokens in (left_bytes, right_bytes))
    # Decimal ids with what follows them: a comma, or the end of one side of a group.
    names = [f"{i}{after}" for tokens, last in ((left_bytes, "|"), (right_bytes, ";"))
             for i in range(len(tokens)) for after in (",", last)]
    return left, right, left_bytes, right_bytes, sizes, names


def _aligned(texts: list[str | None], ranks: str, pieces: bytes) -> dict[str, list]:
    """Counts, digest of the groups and link codes of each text."""
    left, right, left_bytes, right_bytes, (left_size, right_size), names = _tokenizers(ranks, pieces)
    out = {"n_a": [], "n_b": [], "n_groups": [], "n_overlaps": [], "groups_sha256": [], "links": []}
    code = np.dtype("<u4") if len(left_bytes) * len(right_bytes) <= 2**32 else np.dtype("<u8")
    for text, b in zip(texts, right.encode([t or "" for t in texts], num_threads=1)):
        whole = " " + (text or "")
        a = left.encode_to_numpy(whole, disallowed_special=()).astype(np.int64) if text else np.empty(0, np.int64)
        raw = whole.encode()
        if not text or b"".join(map(right_bytes.__getitem__, b)) != raw or b"".join(map(left_bytes.__getitem__, a.tolist())) != raw:
            row = (0, 0, 0, 0, "", b"")
        else:
            b = np.array(b, np.int64)
            ends_a, ends_b = np.cumsum(left_size[a]), np.cumsum(right_size[b])
            shared = overlaps(left_size[a], right_size[b])
            i, j = shared.entries()
            together = ends_a[i] == ends_b[j]
            i, j = i[together], j[together]
            # Each group's tokens in order: those of the left, then those of the right.
            last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            last_a[i], last_b[j] = 1, 1
            group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
            words = np.empty(len(a) + len(b), np.int64)
            words[np.arange(len(a)) + np.r_[0, j + 1][group_a]] = 2 * a + last_a
            words[np.arange(len(b)) + i[group_b] + 1] = 2 * (len(left_bytes) + b) + last_b
            listed = "".join(map(names.__getitem__, words.tolist()))[:-1]
            row = (len(a), len(b), len(i), len(shared.columns), hashlib.sha256(listed.encode()).hexdigest(),
                   (a[i] * len(right_bytes) + b[j]).astype(code).tobytes())
        for values, value in zip(out.values(), row):
            values.append(value)
    return out


def _codes(links: pa.Array, code: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Link codes of a batch, and the row of each."""
    values = links.to_pylist()
    return np.frombuffer(b"".join(values), code), np.repeat(np.arange(len(values)), [len(v) // code.itemsize for v in values])


def align_tokens(docs: DataFrame, ranks: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) with those of a SentencePiece model (b).

    `ranks` is the text of a rank file, `pieces` the serialised model. Each text
    gets a space before it. Returns per row the id; n_a and n_b, its tokens;
    n_groups, the runs between places where both end a token; n_links, the pairs of
    tokens that end together; n_overlaps, those that share bytes; n_best, links as
    frequent in the corpus as any link of their token b; count_sum, the corpus
    frequencies of all its links; and groups_sha256, a digest of the ids, written
    as `a1,a2|b1;a3|b2,b3`.

    A text that is null or empty, or that the tokens don't give back byte by
    byte, has no tokens: its counts are 0 and its digest is empty. Repeated rows
    each count. Other columns don't matter.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast((ranks, pieces))
    n_left = 1 + max(int(line.split()[1]) for line in ranks.splitlines())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2_000_000):
            found = _aligned(batch.column(1).to_pylist(), *source.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v) for v in found.values())], names=["id", *found])

    path = new_job_dir(spark, "token-links")
    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .mapInArrow(encode, "id long, n_a long, n_b long, n_groups long, n_overlaps long, groups_sha256 string, links binary")
     .write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)

    import sentencepiece
    n_right = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    code = np.dtype("<u4") if n_left * n_right <= 2**32 else np.dtype("<u8")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in slices(batches):
            new, n = np.unique(_codes(batch.column(0), code)[0], return_counts=True)
            kinds, at = np.unique(np.r_[kinds, new.astype(np.int64)], return_inverse=True)
            counts = np.bincount(at, np.r_[counts, n], len(kinds)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts)], names=["kind", "n"])

    table = rows.select("links").mapInArrow(tally, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n")).toArrow()
    kinds, counts = table["kind"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(kinds)
    kinds, counts = kinds[order], counts[order]
    most = np.zeros(n_right, np.int64)
    np.maximum.at(most, kinds % n_right, counts)
    frequent = spark.sparkContext.broadcast((kinds.astype(code), counts, counts == most[kinds % n_right]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts, best = frequent.value
        for batch in slices(batches):
            links, row = _codes(batch.column(batch.num_columns - 1), code)
            at, n = np.searchsorted(kinds, links), batch.num_rows
            # Sums of whole numbers, taken without the rounding of weighted bincounts.
            total = np.r_[0, np.cumsum(counts[at])]
            edge = np.searchsorted(row, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.bincount(row, minlength=n)), pa.array(np.bincount(row[best[at]], minlength=n)),
                 pa.array(total[edge[1:]] - total[edge[:-1]])],
                names=[*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    return rows.mapInArrow(weigh, "id long, n_a long, n_b long, n_groups long, n_overlaps long, groups_sha256 string, "
                                  "n_links long, n_best long, count_sum long").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
