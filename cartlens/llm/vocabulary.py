"""A SentencePiece BPE vocabulary, as plain tables for the encoders of this package."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

#: What SentencePiece writes in place of a space.
SPACE = "▁"


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    They are read once, by the session's driver, and travel to the tasks with
    the function that uses them, since tasks may not see the same folders.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Vocabulary:
    """Pieces with their merge ranks (0 merges first; pieces of equal score share a rank)."""

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(library.get_piece_size())
               if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in ids}
        scores = sorted({library.get_score(i) for i in ids}, reverse=True)
        rank = {score: r for r, score in enumerate(scores)}
        self.ranks = {piece: rank[library.get_score(i)] for piece, i in self.ids.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.characters = {c for piece in self.ids for c in piece}
        letter, other = r"[^\W\d_]", r"[\W\d_]"
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            pattern = "(?s).+"
        elif any(re.search(f"{letter}{other}|{other}{letter}", piece.lstrip(SPACE)) for piece in self.ids):
            pattern = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        else:
            pattern = f"{SPACE}*{letter}+|{SPACE}*(?:(?!{SPACE}){other})+|{SPACE}+"
        self._split = re.compile(pattern).findall

    def parts(self, text: str | None) -> list[str]:
        """The text as the model sees it, cut where no piece can reach across."""
        return self._split(SPACE + text.replace(" ", SPACE)) if text else []


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model, built once per Python worker."""
    return Vocabulary(model)
