"""Clusters of texts that share most of their word shingles, by MinHash and bands.

Two texts have the same smallest hash with the chance that their shingle sets
overlap. Texts that agree in a whole band of such minima link, and a cluster is
all that links reach. No pairs are compared, so the work grows with the number
of texts, however many copies one of them has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.repeated_passages import run_hashes
from podium.llm.words import slices
from podium.operators.components import component_labels

# Texts alike by 0.8 miss each other once in 12,000 times; those alike by 0.3 link once in 100.
_BANDS, _ROWS = 40, 7
_FACTORS = np.random.default_rng(1).integers(0, 1 << 31, _BANDS * _ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.random.default_rng(2).integers(0, 1 << 63, (_BANDS, _ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def bands(text: str, shingle: int) -> np.ndarray:
    """A hash of each band of the text's minima; none for a text without words.

    A text of fewer words than a shingle is one shingle.
    """
    hashes = run_hashes(text, min(shingle, len(text.encode().split())) or 1)
    if not len(hashes):
        return np.empty(0, np.int64)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.min([(hashes[i:i + 1024] * _FACTORS[:, None]).min(1) for i in range(0, len(hashes), 1024)], axis=0)
    return (least.reshape(_BANDS, _ROWS) * _MIX).sum(1, dtype=np.uint64).view(np.int64)


def near_clusters(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """(text_key, label): the cluster of every text with words, by the text's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [bands(t, shingle) for t in batch.column(1).to_pylist()]
            keys = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate(found))], names=["text_key", "band"])

    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")
    return component_labels(texts.mapInArrow(run, "text_key long, band long"), "text_key", ["band"])
