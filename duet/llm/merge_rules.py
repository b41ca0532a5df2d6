"""Byte-pair merge rules as an automaton: which pieces may follow each other in an encoding.

A row of pieces is the encoding of its text exactly if each two neighbours are the
encoding of theirs.  That turns the greedy merging of a whole word into steps from
one piece to the next, each of which is worked out once and then looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

Symbols = str | bytes


class MergeRules:
    """``rank`` gives the priority of merging two neighbouring pieces (lowest first), or None."""

    def __init__(self, rank: Callable[[Symbols, Symbols], float | None]):
        self._rank = rank
        self._follows: dict[tuple[Symbols, Symbols], bool] = {}
        self._whole: dict[Symbols, bool] = {}

    def merge(self, text: Symbols) -> list[Symbols]:
        """Encode ``text`` by merging: always the best pair, the leftmost of equals."""
        parts: list[Symbols] = [text[i:i + 1] for i in range(len(text))]
        ranks = [self._rank(*pair) for pair in zip(parts, parts[1:])]
        while True:
            best = min((r for r in ranks if r is not None), default=None)
            if best is None:
                return parts
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = self._rank(parts[at], parts[at + 1])
            if at:
                ranks[at - 1] = self._rank(parts[at - 1], parts[at])

    def whole(self, piece: Symbols) -> bool:
        """Whether ``piece`` encodes to itself, so that it can occur in an encoding."""
        if (known := self._whole.get(piece)) is None:
            known = self._whole[piece] = self.merge(piece) == [piece]
        return known

    def follows(self, piece: Symbols | None, after: Symbols) -> bool:
        """Whether ``after`` may come next after ``piece`` (None: at the start)."""
        if piece is None:
            return self.whole(after)
        if (known := self._follows.get((piece, after))) is None:
            known = self._follows[piece, after] = self.whole(after) and self.merge(piece + after) == [piece, after]
        return known


def endings(pieces: Sequence[Symbols]) -> set[Symbols]:
    """Every ending of a piece, itself included."""
    return {piece[at:] for piece in pieces for at in range(len(piece))}


def beginnings(pieces: Sequence[Symbols]) -> set[Symbols]:
    """Every proper beginning of a piece, the empty one included."""
    return {piece[:size] for piece in pieces for size in range(len(piece))}
