"""Probability of words under all their segmentations into subword pieces."""

from __future__ import annotations

from collections import defaultdict
from math import exp, log, prod

#: Marks the start of a word in the vocabulary.
MARK = "▁"
#: Pieces that stand for single bytes of characters outside the vocabulary.
BYTES = [f"<0x{b:02X}>" for b in range(256)]
#: Probabilities below this are scaled up by its inverse, so those of long words stay above zero.
SMALL = 1e-100


class Lattice:
    """Segmentations over pieces with natural-log scores, which include all ``BYTES``."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.bytes = [exp(scores[b]) for b in BYTES]
        pieces = {p: exp(s) for p, s in scores.items() if not p.startswith("<0x")}
        self.longest = max(map(len, pieces), default=1)
        # Beginnings of pieces that are no pieces themselves have no weight.
        self.steps = {p[:k]: 0.0 for p in pieces for k in range(1, len(p))} | pieces

    def _forward(self, text: str, edges: list | None = None) -> tuple[list[float], list[int]]:
        """Probability of reaching each place of a text, and how often it was scaled up.

        Adds the pieces on the way to ``edges``: start, end, weight, and whether it is in the vocabulary.
        """
        steps, size, scaled = self.steps, len(text), 0
        reach, scales = [1.0] + [0.0] * size, [0] * (size + 1)
        for start in range(size):
            here = reach[start]
            if here < SMALL:
                scaled += 1
                for i in range(start, min(size, start + self.longest) + 1):
                    reach[i] /= SMALL
                here = reach[start]
            scales[start] = scaled
            if not steps.get(text[start]):
                weight = prod([self.bytes[b] for b in text[start].encode()])
                reach[start + 1] += here * weight
                if edges is not None:
                    edges.append((start, start + 1, weight, False))
            for end in range(start + 1, size + 1):
                weight = steps.get(text[start:end])
                if weight is None:
                    break
                if weight:
                    reach[end] += here * weight
                    if edges is not None:
                        edges.append((start, end, weight, True))
        scales[size] = scaled
        return reach, scales

    def score(self, word: str) -> float:
        """Log probability of a word, all segmentations together."""
        reach, scales = self._forward(MARK + word)
        return log(reach[-1]) + scales[-1] * log(SMALL)

    def expect(self, word: str, into: defaultdict) -> None:
        """Add how often each piece is expected in one occurrence of a word."""
        text, edges = MARK + word, []
        reach, scales = self._forward(text, edges)
        behind = [0.0] * len(text) + [1 / reach[-1]]
        for start, end, weight, known in reversed(edges):
            rest = behind[end] * weight
            if scales[end] != scales[start]:
                rest *= SMALL ** (scales[start] - scales[end])
            behind[start] += rest
            if known:
                into[text[start:end]] += reach[start] * rest
            else:
                for b in text[start].encode():
                    into[BYTES[b]] += reach[start] * rest
