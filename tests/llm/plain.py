"""Brute-force versions of the corpus operators, in plain Python over small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

ODD_TEXTS = [None, "", " \t\n\r\v\f ", "a", "…", "A b C d", "é è ü ß 漢字 emoji 😀 end", "x" * 5000,
             " not a separator ", "tail space ", "\x1cfile separator", "0 1 2 3 4 5 6 7 8 9 10 11"]
_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.translate(_LOWER) if lower else text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_overlap(docs: list[tuple], items: list[tuple], window: int = 10) -> dict:
    """doc_id -> (n_words, n_hit, items found)."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text, pattern, lower=True)
        for k in range(max(len(w) - window, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + window]), set()).update([] if item is None else [str(item)])
    out = {}
    for doc, text in docs:
        w, hit, found = words(text, pattern, lower=True), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        out[doc] = (len(w), len(hit), ",".join(sorted(found)))
    return out


def secret_base(text: str | None) -> list[tuple]:
    """(start, place of the kind, end, kind) of the base kinds."""
    out = []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "", re.ASCII)
                if len(m[group]) >= least]
    return sorted(out)


def components(nodes: list, links: list[tuple]) -> dict:
    """Each node's smallest reachable node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text: str | None, length: int = 5) -> frozenset:
    w = words(text, lower=True)
    return frozenset(tuple(w[k:k + length]) for k in range(max(len(w) - length, 0) + 1)) if w else frozenset()


def similar_texts(docs: list[tuple], percent: int = 80) -> dict:
    """doc_id -> (size of the shingle set, component)."""
    sets = [(d, shingles(t)) for d, t in docs]
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k]
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    root = components([d for d, _ in sets], links)
    return {d: (len(s), root[d]) for d, s in sets}


def without_repeats(docs: list[tuple], window: int = 50) -> dict:
    """doc_id -> (n_words, n_removed, sha256 of what is kept)."""
    first: dict[tuple, int] = {}
    split = sorted((d, words(t)) for d, t in docs)
    out = {}
    for d, w in split:
        gone = set()
        for k in range(len(w) - window + 1):
            if first.setdefault(tuple(w[k:k + window]), d) < d:
                gone.update(range(k, k + window))
        out[d] = (len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def token_pairs(texts: list[str | None], encode_a, encode_b) -> tuple[list[tuple], dict]:
    """Per text its measures, and the count of each pair (b, a); each encoder returns (id, bytes) for every token."""
    def spans(tokens):
        at = 0
        for k, body in tokens:
            yield at, at + len(body), k
            at += len(body)

    linked, cut = [], []
    for text in texts:
        whole = b" " + (text or "").encode()
        a, b = (list(encode(text)) if text else [] for encode in (encode_a, encode_b))
        if any(b"".join(body for _, body in side) != whole for side in (a, b)):
            a, b = [], []
        a, b = list(spans(a)), list(spans(b))
        linked.append([(y[2], x[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(k) for i, j, k in side if begin <= i and j <= end) for side in (a, b)))
            begin = end
        cut.append((len(a), len(b), len(groups), sha256(";".join(groups)) if groups else ""))
    counts = Counter(pair for links in linked for pair in links)
    most = {}
    for (b, _), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(*c[:3], len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), c[3])
            for c, links in zip(cut, linked)], counts


def collocations(docs: list[tuple], least: int, top: int) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) from (text, lang)."""
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", (text or "").translate(_LOWER)):
            w = words(piece, r"[^\x20\x09]+")
            totals[lang] += len(w)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {(q[i:j], a) for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q)}
        rows = []
        for p, a in candidates.items():
            if (p, a) not in inner:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out
