"""Runs: stretches of a text in which a phrase repeats back to back, and texts without the repeats.

A run is a longest stretch of words with a period q (words q apart are equal)
that holds the phrase at least four times.  Such a run contains a whole block of
2^k words that starts at a multiple of 2^k and has q <= 2^k < 2q (at least two
words).  The block occurs again next to itself, in the window of 2^k words
before or after it, and its occurrences there lie in one arithmetic progression
whose difference is q.  So the nearest occurrence of every such block gives all
candidate periods, and comparing words in both directions gives the run.

The occurrences come from a suffix array over the words of a whole batch of
texts: those of a block are one interval of it, and a wavelet tree over the
array finds the nearest position within an interval.  All blocks of all texts
of a batch are looked up together.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_batches

#: Times that a run holds its phrase at least, and words that it has at least.
TIMES, WORDS = 4, 6

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Order statistics over intervals of an array of different integers from 0 up."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = (values >> bit) & 1
            zeros_before = np.r_[0, np.cumsum(1 - ones)].astype(np.int32)
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            values = np.r_[values[ones == 0], values[ones == 1]]

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each interval are less than its bound."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros_before, zeros in self.levels:
            low0, high0 = zeros_before[low], zeros_before[high]
            one = (bound >> bit) & 1 == 1
            count += np.where(one, high0 - low0, 0)
            low, high = np.where(one, zeros + low - low0, low0), np.where(one, zeros + high - high0, high0)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, order: np.ndarray) -> np.ndarray:
        """The value at place ``order`` (from 0) of each interval's values in ascending order."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros_before, zeros in self.levels:
            low0, high0 = zeros_before[low], zeros_before[high]
            one = order >= high0 - low0
            order = np.where(one, order - (high0 - low0), order)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros + low - low0, low0), np.where(one, zeros + high - high0, high0)
        return found


def _suffix_array(codes: np.ndarray, stops: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list]:
    """Suffix array of texts that lie end to end, and the intervals of their aligned blocks.

    ``starts`` and ``stops`` give the text of every word, and words of different
    texts have different ``codes``.  Returns the array and, for blocks of 2, 4,
    8 ... words that occur more than once, ``length, positions, low, high``.
    Sorting stops at the longest block that any text holds twice.
    """
    size = len(codes)
    array = np.argsort(codes, kind="stable")
    change = np.diff(codes[array], prepend=-1) != 0
    rank = np.empty(size, np.int64)
    rank[array] = np.maximum.accumulate(np.where(change, np.arange(size), 0))
    slots, blocks, length = np.arange(size), [], 1
    longest = int((stops - starts).max(initial=0))
    while True:
        # only suffixes whose first words occur elsewhere need another look
        group = rank[array[slots]]
        again = np.r_[group[1:] == group[:-1], False]
        slots = slots[again | np.r_[False, again[:-1]]]
        if len(slots) and length > 1:
            at = array[slots]
            first = np.flatnonzero(np.diff(rank[at], prepend=-1))
            stop = np.repeat(np.r_[slots[first[1:] - 1], slots[-1]] + 1, np.diff(np.r_[first, len(slots)]))
            aligned = ((at - starts[at]) % length == 0) & (at + length <= stops[at])
            blocks.append((length, at[aligned], rank[at[aligned]], stop[aligned]))
        if not len(slots) or length * 2 > longest // 2:
            return array, blocks
        at = array[slots]
        after = at + length
        inside = after < stops[at]
        key = rank[at] * (size + 1) + np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        order = np.argsort(key, kind="stable")
        array[slots] = at = at[order]
        rank[at] = slots[np.maximum.accumulate(np.where(np.diff(key[order], prepend=-1) != 0, np.arange(len(at)), 0))]
        length *= 2


def _candidates(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which words seem to repeat, and the distances at which they do."""
    array, blocks = _suffix_array(codes, stops, starts)
    if not blocks:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    length, at, low, high = (np.concatenate(column) for column in zip(
        *[(np.full(len(at), length), at, low, high) for length, at, low, high in blocks], strict=True))
    tree = WaveletTree(array)
    here = tree.below(low, high, at)
    found = []
    for side, there in ((1, here + 1), (-1, here - 1)):
        some = np.flatnonzero((there >= 0) & (there < high - low))
        distance = side * (tree.smallest(low[some], high[some], there[some]) - at[some])
        # shorter distances are found by shorter blocks
        near = (distance <= length[some]) & ((2 * distance > length[some]) | (length[some] == 2))
        distance = distance[near]
        found.append((at[some][near] - (distance if side < 0 else 0), distance))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _equal_up_to(left: np.ndarray, right: np.ndarray) -> int:
    """Number of leading values that two arrays share, read in growing steps."""
    size, done, step = min(len(left), len(right)), 0, 16
    while done < size:
        other = left[done:done + step][:size - done] != right[done:done + step][:size - done]
        if other.any():
            return done + int(other.argmax())
        done, step = done + len(other), step * 4
    return size


def find_runs(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of every run of each list of words, by start and then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    runs: list[dict] = [{} for _ in texts]
    if not sizes.sum():
        return [[] for _ in texts]
    numbers: dict = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text), np.int64, ends[-1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts, stops = (ends - sizes)[owner], ends[owner]
    places, periods = _candidates(owner * len(numbers) + words, starts, stops)
    done: tuple[int, int] = (0, 0)
    for place in np.lexsort((places, periods)):
        at, period = int(places[place]), int(periods[place])
        if done[0] == period and at < done[1]:
            continue
        begin, stop = int(starts[at]), int(stops[at])
        right = at + _equal_up_to(words[at:stop - period], words[at + period:stop])
        left = at - _equal_up_to(words[begin:at][::-1], words[begin + period:at + period][::-1])
        done = (period, right)
        length = right - left + period
        if length >= max(WORDS, TIMES * period):
            known = runs[owner[at]]
            known[left - begin, length] = min(period, known.get((left - begin, length), period))
    return [sorted((start, length, period) for (start, length), period in found.items()) for found in runs]


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that some run holds after its first phrase."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return list(compress(words, keep))


def periodic_runs(text: Column) -> Column:
    """The runs of each text, and the text with each run cut to its first phrase.

    Words are what ASCII white space separates, numbered from 0.  Returns a
    struct of ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in
    words, by start) and ``collapsed`` (the words kept, with one space between
    them).  Null, empty and blank texts have no words, no runs and an empty text.
    """

    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        words = [t.encode().split() if t else [] for t in texts.to_pylist()]
        runs = find_runs(words)
        kept = [b" ".join(without_repeats(w, r)) for w, r in zip(words, runs, strict=True)]
        names = ("start", "length", "period")
        return pa.StructArray.from_arrays([
            pa.array(map(len, words), pa.int64()),
            pa.array([[dict(zip(names, run, strict=True)) for run in r] for r in runs], pa.list_(RUN)),
            pa.array(kept, pa.binary()).cast(pa.string()),
        ], ["n_words", "runs", "collapsed"])

    return found(text)


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``periodic`` (see ``periodic_runs``), replacing one of that name."""
    return text_batches(docs).withColumn("periodic", periodic_runs(F.col("text")))
