"""Token ids of a corpus as ORC files, in document order.

Writing sorts documents by id over range partitions, so that each file holds a
contiguous range of documents. ORC stores the ids with integer run-length
encoding, keeps row indexes, and Bloom filters on the document id: readers take
stripes in parallel and skip those that cannot hold a wanted document.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.words import FrequentWords, RecentWords, slices

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
}

# A space before white space; a place just before a space and a visible character.
_SPACE_RUN = re.compile(r" \s")
_WORD_START = re.compile(r"(?= \S)")
# A space before anything that may count as white space, as Arrow's expressions write it.
_MAYBE_SPACE_RUN = r" [\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"
# Places inside a word where a byte-level vocabulary never joins either: behind letters, and
# before letters that follow a line's end or a mark other than an apostrophe.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_PART_START = re.compile(rf"(?<=[{_LETTER}])(?=[!-@\n])|(?<=[!-&(-/:-@])(?=[{_LETTER}])|(?<=[!-@{_LETTER}]\n)(?=[{_LETTER}])")


def split_words(text: str) -> list[str]:
    """Cut a text where a byte-level vocabulary never joins: before a space that precedes a word.

    The first part is as it stands; each later one lacks its leading space.
    """
    if _SPACE_RUN.search(text):
        first, *rest = _WORD_START.split(text)
        return [first, *(w[1:] for w in rest)]
    return text.split(" ")


def _lists(parts: list[bytes]) -> pa.ListArray:
    """Little-endian 32-bit integers, one list for each of `parts`."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<i4")))


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str, end_id: int):
    """A function from an array of texts to the lists of their ids, each with `end_id` appended.

    Each Python worker makes it once and keeps it for its later tasks.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    end = _lists([np.array([end_id], "<u4").tobytes()])

    def ids(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for i in range(0, len(texts), 1000)
                for e in tokenizer.encode_batch_fast(texts[i:i + 1000], add_special_tokens=False)]

    starts_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    starts_word[[i for t, i in tokenizer.get_vocab().items() if t.startswith("Ġ")]] = True

    def part_ids(parts: list[str]) -> list[bytes]:
        """Ids of each part. Many words with a space before them go as one text, cut again at the tokens with a space."""
        found = dict.fromkeys(parts)
        plain = [p for p in parts if p.rfind(" ") == 0 and len(p) > 1]
        odd = [p for p in parts if p.rfind(" ") != 0 or len(p) == 1]
        found.update(zip(odd, ids(odd)))
        for i in range(0, len(plain), 1000):
            some = plain[i:i + 1000]
            data, = ids(["".join(some)])
            cuts = [*(4 * np.flatnonzero(starts_word[np.frombuffer(data, "<u4")])).tolist(), len(data)]
            found.update(zip(some, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        return list(found.values())

    memory = FrequentWords(part_ids, limit=30_000, limit_chars=1_000_000)

    def ids_by_parts(texts: list[str], whole: Iterable[bool] = repeat(False)) -> pa.ListArray:
        """Ids of each text, put together from those of its parts, unless it is to be taken whole."""
        parts, ends = [], [0]
        for text, uncut in zip(texts, whole):
            if uncut or text[1:].isalpha():
                parts.append(text)
            else:
                parts += _PART_START.split(text)
            ends.append(len(parts))
        memory.learn(parts)
        lists = _lists([memory[p] for p in parts])
        return pa.ListArray.from_arrays(lists.offsets.take(pa.array(ends)), lists.values)

    def word_ids(words: pa.Array) -> pa.ListArray:
        """Ids of each word with a space before it."""
        return ids_by_parts([" " + w for w in words.to_numpy(zero_copy_only=False).tolist()])

    spaced = RecentWords(word_ids, limit=1_000_000, limit_chars=16_000_000)

    def encode(texts: pa.Array) -> pa.ListArray:
        # The strings of special tokens can stand anywhere in a text, so such texts are encoded whole.
        whole = np.zeros(len(texts), bool)
        for token in special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        slow = whole | pc.match_substring_regex(texts, _MAYBE_SPACE_RUN).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.if_else(pa.array(slow), "", texts), " ")
        if slow.any():
            odd = np.flatnonzero(slow)
            cut = [[t] if w else split_words(t) for t, w in zip(texts.take(pa.array(odd)).to_pylist(), whole[odd])]
            places = np.arange(len(texts))
            places[odd] = len(texts) + np.arange(len(odd))
            words = pa.concat_arrays([words, pa.array(cut, words.type)]).take(pa.array(places))
        offsets, words = words.offsets.to_numpy(), words.values

        # Equal words are encoded once: `places` leads from each word of the texts to its ids.
        first = np.zeros(len(words), bool)
        first[offsets[:-1]] = True
        later = words.filter(pa.array(~first)).dictionary_encode()
        places = np.empty(len(words), np.int64)
        places[~first] = later.indices.to_numpy()
        places[first] = len(later.dictionary) + np.arange(len(texts))
        known = pa.concat_arrays([
            spaced.lookup(later.dictionary),
            ids_by_parts(words.filter(pa.array(first)).to_pylist(), whole),
            end])
        found = known.take(pa.array(np.insert(places, offsets[1:], len(known) - 1)))
        ends = found.offsets.to_numpy()[offsets + np.arange(len(offsets))]
        return pa.ListArray.from_arrays(pa.array(ends), found.values)

    return encode


def write_token_table(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text with the tokenizer and write the ids below `path`, in ascending id order.

    `tokenizer_json` is the tokenizer's file as text. `end_id` closes each
    document. A null text counts as empty, a null id sorts first, and rows that
    repeat are all written. `path` must be new.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer_json)

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, before = encoder(source.value, end_id), TaskContext.get().partitionId(), 0
        for batch in slices(batches, 6_000_000):
            tokens = encode(batch.column(1))
            ends = tokens.offsets.to_numpy()[1:].astype(np.int64)
            sizes = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(sizes), shard, np.int32)),
                 pa.array(before + ends - sizes), pa.array(sizes), tokens],
                names=["doc_id", "shard", "shard_start", "n_tokens", "token_ids"])
            before += int(ends[-1])
            del tokens
            pa.default_memory_pool().release_unused()

    (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                 F.coalesce(F.col(text_column), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode_rows, "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: doc_id, start (ids of all documents before it), n_tokens and token_ids.

    Filters on doc_id skip files, stripes and row groups by their statistics
    and Bloom filters.
    """
    rows = spark.read.orc(path)
    # One row per written file: its first id's place among all ids.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shard_offset"))
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids")


@F.pandas_udf(T.LongType())
def _ids_crc32(ids):
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def ids_crc32(token_ids: Column) -> Column:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return _ids_crc32(token_ids)
