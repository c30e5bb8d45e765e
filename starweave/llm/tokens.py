"""Token ids of whole texts from a public byte-pair vocabulary file."""

from __future__ import annotations

import base64
import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import tiktoken

#: How the vocabulary's own tokenizer splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space as the pattern above understands it, in runs that are encoded apart.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


class Encoder:
    """Encodes whole texts to 32-bit ids; a special token's name in a text becomes its one id.

    Special tokens are listed in the tokenizer's ``.json`` file beside ``ranks``.
    """

    def __init__(self, ranks: str) -> None:
        lines = Path(ranks).read_bytes().splitlines()
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        added = json.loads(Path(ranks).with_suffix(".json").read_bytes())["added_tokens"]
        special = {token["content"]: token["id"] for token in added}
        self.special = tuple(special)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens=special)

    def encode(self, text: str) -> array:
        """Ids of a whole text.

        The splitting pattern can't get over very long runs of white space, so
        such a run is encoded apart, as the one piece that the pattern makes of
        it.  Its last character stays with what follows, unless that is the end
        or a special token.
        """
        ids, start = array("I"), 0
        for run in _LONG_GAP.finditer(text):
            ends = run.end() == len(text) or text.startswith(self.special, run.end())
            end = run.end() if ends else run.end() - 1
            ids.extend(self.encoding.encode(text[start:run.start()], allowed_special="all"))
            ids.extend(self.encoding._encode_single_piece(text[run.start():end]))
            start = end
        ids.extend(self.encoding.encode(text[start:] if start else text, allowed_special="all"))
        return ids


@lru_cache(maxsize=1)
def shared_encoder(ranks: str) -> Encoder:
    """The encoder that all tasks of one worker process use, one after the other."""
    return Encoder(ranks)
