"""Encoding texts piece by piece with a bounded memory of pieces seen before.

Words repeat, so a worker encodes each distinct piece once and looks up the rest. The memory lives as
long as the Python worker process and is emptied when it is full, so its size never follows the data.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

# Entries a worker keeps, about 200 bytes each, and the longest piece worth keeping.
MOST_PIECES = 600_000
LONGEST_KEPT = 64
# Pieces that are encoded in one call.
PIECES_AT_ONCE = 1 << 15
# Characters of text that are cut into pieces at a time.
BLOCK_CHARS = 2_000_000

_CUT = re.compile(r"(?=[ \n]\S)")
_UNEVEN = re.compile(r"[ \n](?:\s|\Z)")


def cut_at_spaces(text: str, whole: Iterable[str] = ()) -> list[str]:
    """Cut ``text`` before every space or line end that a visible character follows.

    Byte-level vocabularies attach a space to the word after it and keep white space before it apart, so
    no token crosses such a cut. A text that holds one of the strings ``whole`` (special tokens) stays in
    one piece, because white space before a special token belongs together.
    """
    if any(mark in text for mark in whole):
        return [text]
    if "\0" in text or _UNEVEN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def blocks(texts: list[str], chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of ``texts`` of about ``chars`` characters, one text at least."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


@contextmanager
def cycle_search_paused():
    """Keeps Python from searching for reference cycles: lists of pieces have none, and are long."""
    searching = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searching:
            gc.enable()


class PieceMemory:
    """What a function makes of pieces of text, remembered between calls.

    ``encode_many`` gets distinct pieces and returns bytes for each.
    """

    def __init__(self, encode_many: Callable[[list], list[bytes]], most: int = MOST_PIECES):
        self.encode_many = encode_many
        self.most = most
        self.known: dict = {}

    def encode(self, texts: list[list]) -> list[bytes]:
        """For each text, given as its pieces, the joined bytes of all its pieces."""
        with cycle_search_paused():
            return self._encode(texts)

    def _encode(self, texts: list[list]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        fresh = list(set().union(*texts).difference(self.known))
        for start in range(0, len(fresh), PIECES_AT_ONCE):
            some = fresh[start : start + PIECES_AT_ONCE]
            self.known.update(zip(some, self.encode_many(some)))
        joined = [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]
        for piece in fresh:
            if len(piece) > LONGEST_KEPT:
                del self.known[piece]
        return joined
