"""The corpus operators in a few lines of plain Python each, to compare with."""

import re

WORDS = re.compile(r"[^ \t-\r]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower(text):
    return (text or "").translate(_LOWER)


def runs(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def exact_copies(texts):
    """doc_id -> (keep_id, group_size)."""
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[ \t-\r]", "", t or ""), []).append(i)
    return {i: (min(g, key=lambda k: (-len(texts[k] or ""), k)), len(g)) for g in groups.values() for i in g}


def without_repeats(texts, size):
    """doc_id -> kept words, without windows that an earlier document has."""
    words, first = {i: WORDS.findall(t or "") for i, t in texts.items()}, {}
    for i in sorted(words):
        for w in runs(words[i], size):
            first.setdefault(w, i)
    out = {}
    for i, own in words.items():
        keep = [True] * len(own)
        for at, w in enumerate(runs(own, size)):
            if first[w] < i:
                keep[at : at + size] = [False] * size
        out[i] = [w for w, k in zip(own, keep) if k]
    return out


def near_copies(texts, n, percent):
    """doc_id -> (number of shingles, component, number of links)."""
    sets = {}
    for i, t in texts.items():
        words = WORDS.findall(lower(t))
        sets[i] = set(runs(words, n)) if len(words) >= n else {tuple(words)} if words else set()
    above, links = {i: i for i in sets}, dict.fromkeys(sets, 0)

    def top(i):
        return i if above[i] == i else top(above[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                above[y] = x
                links[i] += 1
                links[j] += 1
    return {i: (len(s), top(i), links[i]) for i, s in sets.items()}


def benchmark_hits(texts, items, size):
    """doc_id -> (words, hit words, sorted item ids)."""
    wanted = {}
    for i, t in items:
        words = TERMS.findall(lower(t))
        for w in runs(words, size) if len(words) >= size else [tuple(words)] if words else []:
            wanted.setdefault(w, set()).add(i)
    out = {}
    for i, t in texts.items():
        words, found = TERMS.findall(lower(t)), set()
        hit = [False] * len(words)
        for length in {len(w) for w in wanted}:
            for at, w in enumerate(runs(words, length)):
                if w in wanted:
                    hit[at : at + length] = [True] * length
                    found |= wanted[w]
        out[i] = (len(words), sum(hit), sorted(str(f) for f in found if f is not None))
    return out
