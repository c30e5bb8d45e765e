"""Plain Python versions of what the operators compute, and rows to run them on.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_texts(seed: int = 4, many: int = 40) -> list[str | None]:
    """Random word texts with near copies, exact copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(120)
    texts: list[str | None] = [text(rng.randint(1, 200)) for _ in range(many)]
    for _ in range(12):
        split = texts[0 if len(texts) % 2 else 1].split(" ")
        split[rng.randrange(len(split))] = rng.choice(words)
        texts.append(" ".join(split))
    texts += [f"{text(30)} {passage} {text(20)}" for _ in range(3)] + [texts[2], texts[2].upper(), texts[2]]
    return [*texts, None, "", " \n\t ", "a", "one two\x0bthree", "x " * 900, "ab" * 1500, "#*$ | & %\nline\nline\n\n"]


def near_duplicate_roots(texts: list[str | None], ngram: int = 5, percent: int = 75) -> list[int]:
    sets = []
    for text in texts:
        words = SPACED.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + ngram]) for i in range(max(1, len(words) - ngram + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def without_repeats(texts: list[str | None], length: int) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if counts[d[i:i + length]] > 1 for j in range(i, i + length)}
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


def benchmark_hits(text: str | None, items: list[tuple[str, str | None]], window: int = 10) -> tuple[int, int, list[str]]:
    words = PLAIN.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, value in items:
        own = PLAIN.findall((value or "").translate(LOWER))
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[start:start + size]:
                    found.add(item)
                    hit |= set(range(at, at + size))
    return len(words), len(hit), sorted(found)


def phrases(rows: list[tuple[str | None, str | None]], min_count: int, covered: int = 50, top: int = 2000) -> list[tuple]:
    """Collocations of (text, language) rows as (language, rank, phrase, a, l, r, n, score)."""
    counts: dict[str, Counter] = {}
    for text, language in rows:
        own = counts.setdefault("und" if language is None else language, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for language, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        ranked = []
        for phrase, a in own.items():
            longer = [c for p, c in own.items() if len(p) == 3 and c >= min_count and phrase in (p[:2], p[1:])]
            if len(phrase) > 1 and a >= min_count and not any(100 * c >= covered * a for c in longer):
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(language, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return found


def variants(counts: dict[str, int]) -> set[tuple]:
    """Words as (word, form, root, n, n_near, form_n), by trying all edits."""
    letters = {c for word in counts for c in word}
    near, form = {}, {}
    for w in counts:
        edits = {w[:i] + c + w[i + k:] for i in range(len(w) + 1) for c in ("", *letters) for k in (0, 1)}
        near[w] = [x for x in edits if x in counts and x != w]
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
