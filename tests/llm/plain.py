"""The same results as the corpus operators, computed in plain Python, one text at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ITEM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def quality(text: str | None) -> tuple:
    words = SPACED.findall(text or "")
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if SPACED.search(line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    n = len(words)
    failed = n < 20 or 100 * len(covered) > 30 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered), failed


def contamination(texts: list[str | None], items: dict[int, str | None]) -> list[tuple]:
    phrases = defaultdict(set)
    for i, text in items.items():
        words = ITEM.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            phrases[tuple(words[k : k + 13])].add(i)
    sizes = {len(p) for p in phrases}
    out = []
    for text in texts:
        words, hit, found = ITEM.findall((text or "").translate(LOWER)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if p := phrases.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= p
        ids = ",".join(sorted(map(str, found)))
        out.append((len(words), len(hit), len(found), sha(ids), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def shingles(text: str | None, size: int) -> frozenset:
    words = SPACED.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """By id: the number of shingles, and the smallest id that links lead to."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i in sorted(texts):
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i)) for i in texts}


def repeated_bytes(texts: list[str | None], size: int) -> list[bytes]:
    """For each text, 1 for every byte in a string of ``size`` bytes that also starts earlier."""
    seen, marks = set(), []
    for text in texts:
        data = (text or "").encode()
        mark = bytearray(len(data))
        for i in range(len(data) - size + 1):
            s = data[i : i + size]
            if s in seen:
                mark[i : i + size] = b"\x01" * size
            seen.add(s)
        marks.append(bytes(mark))
    return marks


def one_word_apart(a, b):
    """Whether two lists of words are equal but for one word replaced or left out, by trying each."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def word_edits(a, b):
    """The fewest words to replace, insert or leave out to turn one list into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def merkle(rows, fanout=16):
    """By source and place: subroot, root and the digests of each leaf's proof; ``rows`` has (source, doc_id, leaf)."""

    def climb(level):
        """The root of a list of digests, and for each of them its siblings on every level."""
        near = [[] for _ in level]
        place = list(range(len(level)))
        while len(level) > 1:
            for i, p in enumerate(place):
                start = p - p % fanout
                near[i] += level[start:p] + level[p + 1 : start + fanout]
                place[i] = p // fanout
            level = [sha("".join(level[i : i + fanout])) for i in range(0, len(level), fanout)]
        return level[0], near

    sources = sorted({s for s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((i, leaf) for t, i, leaf in rows if t == s) for s in sources}
    trees = {s: climb([leaf for _, leaf in leaves[s]]) for s in sources}
    root, above = climb([trees[s][0] for s in sources])
    return sorted(
        (i, leaf, trees[s][0], root, sha("".join(near + above[k])))
        for k, s in enumerate(sources) for (i, leaf), near in zip(leaves[s], trees[s][1], strict=True)
    )


def alignment(tokens):
    """By text: the counts, groups, links that are the best of their second id, and sum of counts.

    ``tokens`` has, for each text, two lists of (id, bytes), or None.
    """
    overlaps, groups = [], []
    for both in tokens:
        spans = []
        for side in both or ([], []):
            ends = [sum(len(x) for _, x in side[: i + 1]) for i in range(len(side))]
            spans.append([(i, end - len(x), end) for (i, x), end in zip(side, ends, strict=True)])
        a, b = spans
        overlaps.append([(i, j) for i, s, e in a for j, u, v in b if s < v and u < e])
        start, text = 0, []
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            text.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in spans))
            start = end
        groups.append(text)
    counts = Counter(x for links in overlaps for x in links)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (*map(len, both or ((), ())), len(text), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(text))
        for both, text, links in zip(tokens, groups, overlaps, strict=True)
    ]
