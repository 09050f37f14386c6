"""Plain single-machine versions of the text operators, for comparison on small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def words(text, pattern=SPACED, lower=False):
    text = text or ""
    return pattern.findall(text.translate(LOWER) if lower else text)


def quality(documents):
    out = {}
    for doc_id, text in documents:
        w = words(text)
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        found = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if found[tuple(w[i:i + 3])] > 1 for k in range(3)}
        out[doc_id] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                       len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    return out


def licenses(documents):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    out = {}
    for doc_id, text in documents:
        w = words(text, ALPHANUMERIC, True)
        hits = [(i, label) for phrase, label in phrases.items() for i in range(len(w)) if tuple(w[i:i + len(phrase)]) == phrase]
        at = [i for i, _ in hits]
        out[doc_id] = (len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits})))
    return out


def contamination(documents, benchmark):
    windows = defaultdict(set)
    for item, text in benchmark:
        w = words(text, ALPHANUMERIC, True)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[i:i + 10])].add(item)
    sizes, out = {len(x) for x in windows}, {}
    for doc_id, text in documents:
        w, hit, items = words(text, ALPHANUMERIC, True), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        out[doc_id] = (len(w), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit))
    return out


def repeated_bytes(documents, width=100):
    seen, out = set(), {}
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if (part := data[i:i + width]) in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(part)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[doc_id] = (len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def repeated_words(documents, width=13):
    seen, out = set(), {}
    for doc_id, text in sorted(documents):
        w = words(text)
        own = [tuple(w[i:i + width]) for i in range(len(w) - width + 1)]
        gone = {i + k for i, part in enumerate(own) if part in seen for k in range(width)}
        seen.update(own)
        out[doc_id] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def shingle_groups(documents, width=4, percent=85):
    sets = {}
    for doc_id, text in documents:
        w = words(text, lower=True)
        sets[doc_id] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    top = {d: d for d in sets}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    holders = defaultdict(list)
    for d in sorted(sets):
        common = Counter(o for s in sets[d] for o in holders[s])
        for o, n in common.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[o]) - n):
                a, b = sorted((find(d), find(o)))
                top[b] = a
        for s in sets[d]:
            holders[s].append(d)
    return {d: (len(s), find(d)) for d, s in sets.items()}
