"""SentencePiece encoding by backtracking, and decoding.

A sequence of pieces is the one that merging would give exactly when every two
neighbours are: when merging their joined text gives the same two pieces.  So the
encoder takes the longest piece at each position (found for all positions at once
by an Aho-Corasick automaton), checks it against the piece before, falls back to
shorter pieces, and steps back where none fits.  A bitfield marks the positions
from which the text can't be finished, so each is given up at most once.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .vocabulary import SPACE, Vocabulary, read_model, vocabulary

#: Words whose ids a Python worker remembers.
REMEMBERED = 120_000
#: Pairs of pieces that a Python worker remembers to fit or not.
REMEMBERED_PAIRS = 200_000
#: Bytes of an id where ids are kept as bytes.
ID_BYTES = 4


class PieceEncoder:
    """Encodes texts with one model."""

    def __init__(self, words: Vocabulary) -> None:
        self.words = words
        pack = lambda i: np.int32(i).tobytes()
        self.packed = {piece: pack(i) for piece, i in words.ids.items()}
        self.packed_bytes = list(map(pack, words.byte_ids))
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        #: Per piece its own merges in order: the rank of each, and the first and last symbol at that time.
        self.merges: dict[str, list[tuple[int, str, str]]] = {}
        for piece in words.ids:
            steps = self.merge_steps(piece)
            if steps[-1][1] == piece:
                self.merges[piece] = steps
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.merges), None)
                        for piece in self.merges}

    def merge_steps(self, text: str) -> list[tuple[int, str, str]]:
        """Merges the best-ranked neighbours of a short text, leftmost first, until none is left.

        Returns, before each merge, its rank and the outer symbols; at the end a
        rank that is beyond all others.
        """
        ranks, parts, none, steps = self.words.ranks, list(text), len(self.words.ranks), []
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while True:
            best = min(pairs, default=none)
            steps.append((best, parts[0], parts[-1]))
            if best == none:
                return steps
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], none)

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives these two again.

        Merges both again side by side, best rank first and leftmost on ties; they
        fit if the symbols that meet in the middle are never the next to merge.
        """
        ranks, none = self.words.ranks, len(self.words.ranks)
        before, after, i, j = self.merges[left], self.merges[right], 0, 0
        while True:
            (rank_left, _, last), (rank_right, first, _) = before[i], after[j]
            middle = ranks.get(last + first, none)
            if middle < rank_left and middle <= rank_right and middle < none:
                found = False
                break
            if rank_left == rank_right == none:
                found = True
                break
            if rank_left <= rank_right:
                i += 1
            else:
                j += 1
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        self.fits[left, right] = found
        return found

    def run(self, text: str) -> list[str]:
        """Pieces of a text of known characters."""
        longest: dict[int, str] = {}
        for end, (back, piece) in self.automaton.iter(text):
            longest[end - back] = piece
        fits, size = self.fits.get, len(text)
        found: list[str] = []
        position, piece, last = 0, longest[0], ""
        failed = b""  # allocated by the first failure, which most words don't have
        while position < size:
            end = position + len(piece)
            if failed and failed[end >> 3] >> (end & 7) & 1:
                fit = False
            elif last:
                fit = fits((last, piece))
                if fit is None:
                    fit = self.compatible(last, piece)
            else:
                fit = True
            if fit:
                found.append(piece)
                position, last, piece = end, piece, longest.get(end, "")
            elif shorter := self.shorter[piece]:
                piece = shorter
            else:
                failed = failed or bytearray(size // 8 + 1)
                failed[position >> 3] |= 1 << (position & 7)
                piece = found.pop()
                last = found[-1] if found else ""
                position -= len(piece)
        return found

    def part(self, text: str) -> bytes:
        """Ids of one part of a text, ``ID_BYTES`` bytes each.

        Characters that the model lacks become the ids of their bytes.
        """
        if text in self.merges:
            return self.packed[text]
        if self.words.characters.issuperset(text):
            return b"".join(map(self.packed.__getitem__, self.run(text)))
        ids, start = [], 0
        for i, c in enumerate(text + "\0"):
            if c not in self.words.characters:
                if i > start:
                    ids.extend(map(self.packed.__getitem__, self.run(text[start:i])))
                if i < len(text):
                    ids.extend(map(self.packed_bytes.__getitem__, c.encode()))
                start = i + 1
        return b"".join(ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text."""
        parts = self.words.parts(text)
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        for part in set(parts).difference(known):
            known[part] = earlier.get(part) or self.part(part)
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once per Python worker."""
    return PieceEncoder(vocabulary(model))


def encode(text: Column, model_path: str | None = None) -> Column:
    """Ids (array of int) of each text, as the SentencePiece library gives them.

    No begin or end ids; null and empty texts have no ids.
    """
    model = read_model(model_path)

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        pieces = encoder(model)
        ids = [pieces.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return piece_ids.asNondeterministic()(text)  # keeps Spark from encoding once per use of the ids


class PieceDecoder:
    """Decodes ids with one model."""

    def __init__(self, words: Vocabulary) -> None:
        self.library = library = words.library
        self.bytes = {i: bytes([b]) for b, i in enumerate(words.byte_ids)}
        surface = lambda i: library.id_to_piece(i).replace(SPACE, " ").encode()
        special = lambda i: b"" if library.is_control(i) else library.decode([i]).encode()
        self.surface = [self.bytes.get(i) or (special(i) if library.is_control(i) or library.is_unknown(i)
                                              else surface(i)) for i in range(library.get_piece_size())]
        spaced = next((i for p, i in words.ids.items() if p[0] == SPACE != p[-1]), None)
        self.drops_space = spaced is not None and library.decode([spaced])[:1] != " "

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids; broken byte sequences are left to the library."""
        try:
            text = b"".join(map(self.surface.__getitem__, ids)).decode()
        except UnicodeDecodeError:
            return self.library.decode(ids)
        first = next((i for i in ids if self.surface[i]), None)
        return text[1:] if self.drops_space and text[:1] == " " and first not in self.bytes else text


@lru_cache(maxsize=2)
def decoder(model: bytes) -> PieceDecoder:
    """The decoder of a model, built once per Python worker."""
    return PieceDecoder(vocabulary(model))


def decode(ids: Column, model_path: str | None = None) -> Column:
    """Text of each array of ids, as the SentencePiece library decodes it; empty for null."""
    model = read_model(model_path)

    @F.arrow_udf("string")
    def piece_text(rows: pa.Array) -> pa.Array:
        pieces = decoder(model)
        texts = (pieces.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in rows)
        return pa.array(texts, pa.string(), size=len(rows))

    return piece_text(ids)
