"""Token counts by merging many words at once in numpy arrays.

The distinct words of a batch lie end to end in one array of symbols.  In each
step every word merges its own best-ranked pair, all words at the same time;
finished words leave the array.  The symbols left over are the tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .pieces import ID_BYTES, encoder
from .vocabulary import read_model, vocabulary

#: Words whose counts a Python worker remembers.
REMEMBERED = 500_000
#: Characters merged in one array.
ARRAY_CHARACTERS = 2_000_000
#: Words of more characters, which would need as many steps, are encoded by backtracking instead.
LONG_WORD = 400

_NONE = np.int64(1) << 40


class MergeCounter:
    """Counts the tokens of words with one model."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self.words = words = vocabulary(model)
        self.known: dict[str, int] = {}
        symbols = {s: i for i, s in enumerate([*words.ids, *sorted(words.characters.difference(words.ids))])}
        pairs = sorted((symbols[p[:n]] * len(symbols) + symbols[p[n:]], words.ranks[p], symbols[p])
                       for p in words.ids for n in range(1, len(p)) if p[:n] in symbols and p[n:] in symbols)
        self.count = len(symbols)
        self.pair, self.rank, self.result = np.array(pairs or [(-1, 0, 0)], np.int64).T.copy()
        # a symbol is settled if none of its own merges ranks as well as the merge that makes it
        ranks = np.full(self.count, _NONE)
        ranks[self.result] = self.rank
        best = np.full(self.count, _NONE)
        np.minimum.at(best, self.pair // self.count, self.rank)
        np.minimum.at(best, self.pair % self.count, self.rank)
        self.settled = best > ranks
        codes = sorted((ord(c), symbols[c], 1 if c in words.ids else len(c.encode())) for c in words.characters)
        self.codes, self.symbol, self.width = np.array(codes, np.int64).T.copy()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair of symbols."""
        key = np.where((left >= 0) & (right >= 0), left * self.count + right, -2)
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.rank[at], _NONE), self.result[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word."""
        text = "".join(words)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        known = self.codes[at] == code
        symbol = np.where(known, self.symbol[at], -1)
        width = np.where(known, self.width[at], 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        total = np.zeros(len(words), np.int64)
        rank = np.full(len(symbol), _NONE)
        result = np.zeros(len(symbol), np.int64)
        fresh = np.flatnonzero(owner[1:] == owner[:-1])
        while len(symbol):
            rank[fresh], result[fresh] = self.look_up(symbol[fresh], symbol[fresh + 1])
            change = np.flatnonzero(owner[1:] != owner[:-1]) + 1
            starts = np.r_[0, change]
            best = np.minimum.reduceat(rank, starts)
            best = np.repeat(best, np.diff(np.r_[starts, len(owner)]))
            done = best == _NONE
            if done.any():
                total += np.bincount(owner[done], width[done], len(words)).astype(np.int64)
            hit = np.flatnonzero((rank == best) & ~done)
            # of overlapping pairs every other one merges; of unsettled results only the first
            order = np.arange(len(hit))
            runs = np.maximum.accumulate(np.where(np.diff(hit, prepend=-9) > 1, order, 0))
            first = np.diff(owner[hit], prepend=-1) != 0
            word_at = np.maximum.accumulate(np.where(first, order, 0))
            hit = hit[((order - runs) % 2 == 0) & (self.settled[result[hit[word_at]]] | first)]
            symbol[hit] = result[hit]
            width[hit] = 1
            rank[hit] = rank[hit + 1]
            keep = ~done
            keep[hit + 1] = False
            merged = (np.cumsum(keep) - 1)[hit]
            symbol, width, owner, rank, result = symbol[keep], width[keep], owner[keep], rank[keep], result[keep]
            fresh = np.r_[merged, merged - 1]
            fresh = fresh[(fresh >= 0) & (fresh < len(symbol) - 1)]
            same = owner[fresh] == owner[fresh + 1]
            rank[fresh[~same]] = _NONE
            fresh = fresh[same]
        return total

    def tokens(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        out, known = [], self.known
        start = 0
        while start < len(texts):
            if len(known) > REMEMBERED:
                known.clear()
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size < ARRAY_CHARACTERS):
                size += len(texts[stop] or "")
                stop += 1
            parts = [self.words.parts(t) for t in texts[start:stop]]
            if new := list(set().union(*parts).difference(known)):
                short = [w for w in new if len(w) <= LONG_WORD]
                known.update(zip(short, self.merge(short).tolist(), strict=True))
                known.update((w, len(encoder(self.model).part(w)) // ID_BYTES) for w in new if len(w) > LONG_WORD)
            out += [sum(map(known.__getitem__, p)) for p in parts]
            start = stop
        return out


@lru_cache(maxsize=2)
def counter(model: bytes) -> MergeCounter:
    """The counter of a model, built once per Python worker."""
    return MergeCounter(model)


def count_tokens(text: Column, model_path: str | None = None) -> Column:
    """Number of tokens (long) of each text, as the SentencePiece library gives them; 0 for null."""
    model = read_model(model_path)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(counter(model).tokens(texts.to_pylist()), pa.int64())

    return tokens(text)
