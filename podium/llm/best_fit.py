"""Best-fit packing of documents into training sequences, with conflicts.

No sequence holds two documents of one source, or two near-copies of a text. Open
bins are ordered by the room left and carry bitmaps of their sources and
clusters of copies. A document goes to the fullest bin that still has room and
shares no bit with it: the search moves on to the next larger room until a bin
fits. Documents are dealt to shards of like size by a hash, and shards are
packed in parallel; only lengths and keys travel, not texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.near_texts import near_clusters


class OpenBins:
    """Bins by the room left, then by the bitmap of what they hold."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.rooms: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.used = 0  # bit r is set if some bin has room r

    def put(self, size: int, bits: int) -> int:
        """The bin for a piece of `size` that conflicts with bins sharing one of `bits`."""
        ahead = self.used >> size << size
        while ahead:
            room = (ahead & -ahead).bit_length() - 1
            held = next((mask for mask in self.rooms[room] if not mask & bits), None)
            if held is not None:
                bins = self.rooms[room][held]
                chosen = bins.pop()
                if not bins:
                    del self.rooms[room][held]
                    if not self.rooms[room]:
                        self.used ^= 1 << room
                break
            ahead &= ahead - 1
        else:
            room, held, chosen = self.capacity, 0, self.count
            self.count += 1
        if left := room - size:
            self.rooms[left].setdefault(held | bits, []).append(chosen)
            self.used |= 1 << left
        return chosen


def pack_shard(docs: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one shard with columns doc_id, source, cluster and size; gives a row for each piece."""
    docs = docs.sort_values(["size", "doc_id", "cluster"], ascending=[False, True, True])
    sources = {s: 1 << i for i, s in enumerate(docs["source"].unique())}
    copies = docs["cluster"].value_counts()
    clusters = {c: 1 << (len(sources) + i) for i, c in enumerate(sorted(copies.index[copies > 1]))}
    bins, whole, last = OpenBins(capacity), [], []
    for doc_id, source, cluster, size in docs[["doc_id", "source", "cluster", "size"]].itertuples(index=False, name=None):
        full, rest = divmod(size, capacity)
        whole += [(doc_id, i * capacity, capacity) for i in range(full)]
        if rest:
            last.append((rest, doc_id, full * capacity, sources[source] | clusters.get(cluster, 0)))
    rows = []
    for rest, doc_id, start, bits in sorted(last, key=lambda x: -x[0]):
        rows.append((bins.put(rest, bits), doc_id, start, rest))
    rows += [(bins.count + i, *piece) for i, piece in enumerate(whole)]
    return pd.DataFrame(rows, columns=["bin", "doc_id", "start", "size"])


def pack(docs: DataFrame, capacity: int = 1024, shard_documents: int = 4000) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text, source) into bins of `capacity` words.

    One row per piece: bin_id, doc_id, start (its first word) and n_words. A
    longer text fills whole bins, and its rest is packed like a short text. A
    text without words, null included, needs no bin and has a row without one.
    Null sources count as one source. Repeated rows are packed each for itself,
    as copies of one text. Texts that share four fifths of their five-word
    shingles are copies too.
    """
    shards = max(1, -(-docs.count() // shard_documents))
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"),
                        F.xxhash64("text").alias("text_key"), words.cast("long").alias("size"))
    # Rows of one id are copies or clashes; the text's hash keeps many of them from meeting in one shard.
    shard = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(shards))
    clustered = (sizes.withColumn("shard", shard).join(near_clusters(docs), "text_key", "left")
                 .select("shard", "doc_id", "source", F.coalesce("label", "text_key").alias("cluster"), "size"))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        empty = group.loc[group["size"] == 0, ["doc_id"]].assign(start=0, size=0, bin=-1)
        packed = pd.concat([pack_shard(group[group["size"] > 0], capacity), empty]).astype({"bin": "int64"})
        return packed.assign(shard=key[0])[["shard", "bin", "doc_id", "start", "size"]]

    return (clustered.groupBy("shard")
            .applyInPandas(run, "shard long, bin long, doc_id long, start long, size long")
            .select(F.when(F.col("bin") >= 0, F.shiftleft("shard", 32) + F.col("bin")).alias("bin_id"),
                    "doc_id", "start", F.col("size").alias("n_words")))
