"""Plain Python versions of what the text operators compute, one document at a time."""

import hashlib
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def exact_copies(docs):
    groups = {}
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in docs]
    for (i, _), t in zip(docs, texts):
        groups.setdefault(t, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for (i, _), t in zip(docs, texts))


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def benchmark_passages(docs, items, window=13):
    phrases = {}
    for item, text in items:
        w = item_words(text)
        for a in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[a:a + window]), set()).add(item)
    sizes, out = {len(p) for p in phrases}, []
    for i, text in docs:
        w, hit, found = item_words(text), set(), set()
        for n in sizes:
            for a in range(len(w) - n + 1):
                if (p := tuple(w[a:a + n])) in phrases:
                    hit.update(range(a, a + n))
                    found |= phrases[p]
        out.append((i, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[a:a + size]) for a in range(max(1, len(w) - size + 1))} if w else set()


def near_copies(docs, size, percent=80):
    sets = {i: shingle_set(t, size) for i, t in docs}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    where = {}
    for i, s in sets.items():
        for g in s:
            where.setdefault(g, []).append(i)
    for i, s in sets.items():
        shared = {}
        for g in s:
            for j in where[g]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i, _ in docs)


def spans_of(text, patterns):
    """patterns: kind, expression, test of a match."""
    found = []
    for rank, (kind, pattern, test) in enumerate(patterns):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if test(m)]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


SECRETS = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def luhn(d):
    return sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
]


def span_digest(spans):
    return sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))
