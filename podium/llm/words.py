"""A bounded memory of words, kept by each Python worker, and record batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordMemory(dict):
    """Maps a word to its encoding; forgets everything once it holds too much.

    Most words of a corpus repeat, so each is encoded once and looked up
    afterwards. `limit` bounds the number of words and `limit_chars` their
    total length, whatever the corpus holds.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 400_000,
                 limit_chars: int = 16_000_000):
        super().__init__()
        self.encode, self.limit, self.limit_chars, self.chars = encode, limit, limit_chars, 0

    def learn(self, words: list[str]) -> None:
        """Encode those of `words` that are not remembered; all can be looked up until the next call."""
        if len(self) > self.limit or self.chars > self.limit_chars:
            self.clear()
            self.chars = 0
        missing = [w for w in set(words) if w not in self]
        self.chars += sum(map(len, missing))
        self.update(zip(missing, self.encode(missing)))


class FrequentWords(dict):
    """Maps a word to its encoding, and forgets words that stay away.

    When `limit` words have come, those remembered before them go, unless they
    were looked up since. So up to twice as many are held, and the frequent ones stay.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int, limit_chars: int):
        super().__init__()
        self.encode, self.limit, self.limit_chars, self.chars, self.earlier = encode, limit, limit_chars, 0, {}

    def learn(self, words: list[str]) -> None:
        """Encode those of `words` that are not remembered; all can be looked up until the next call."""
        if len(self) > self.limit or self.chars > self.limit_chars:
            self.earlier = dict(self)
            self.clear()
            self.chars = 0
        missing = [w for w in set(words) if w not in self]
        self.chars += sum(map(len, missing))
        new = [w for w in missing if w not in self.earlier]
        self.update((w, self.earlier[w]) for w in missing if w in self.earlier)
        self.update(zip(new, self.encode(new)))


class RecentWords:
    """Encodings of many words as two Arrow arrays, which take a fraction of a dict's memory.

    Each lookup takes the distinct words of a run of texts. Beyond `limit` words
    or `limit_chars` bytes of text, those that stayed away longest go.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], limit: int, limit_chars: int):
        self.encode, self.limit, self.limit_chars, self.words, self.encoded = encode, limit, limit_chars, None, None

    def lookup(self, words: pa.Array) -> pa.Array:
        """The encoding of each of `words`, which must differ."""
        if self.words is None:
            self.words, self.encoded = words, self.encode(words)
            return self.encoded
        places = pc.index_in(words, value_set=self.words)
        new = places.is_null()
        missing = self.encode(words.filter(new))
        new, places = new.to_numpy(zero_copy_only=False), places.fill_null(0).to_numpy().astype(np.int64)
        stay = np.ones(len(self.words), bool)
        stay[places[~new]] = False
        places[new] = len(self.words) + np.arange(len(missing))
        encoded = pa.concat_arrays([self.encoded, missing]).take(pa.array(places))

        stay = pa.array(np.flatnonzero(stay)[:max(0, self.limit - len(words))])
        older = self.words.take(stay)
        sizes = pc.binary_length(older).to_numpy().cumsum(dtype=np.int64)
        room = int(np.searchsorted(sizes, self.limit_chars, "right"))
        self.words = pa.concat_arrays([words, older[:room]])
        self.encoded = pa.concat_arrays([encoded, self.encoded.take(stay[:room])])
        return encoded


def slices(batches: Iterator[pa.RecordBatch], limit_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of about `limit_bytes`; a longer row stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * limit_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
