"""Plain, slow versions of the corpus operators that tests compare with."""

import hashlib
import re
import struct
import zlib
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text, shingle=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """Least index reachable from each index over `linked` pairs of values."""
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(values))]


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


ASSIGN = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def basic_secrets(text):
    """(start, rank, kind, end) of the three basic kinds."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def digest_of_spans(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in spans).encode()).hexdigest()


def little_endian(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc_of_ids(ids):
    return zlib.crc32(little_endian(ids))


def windows(words, size=3):
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def texts_left(rows, max_documents=20, min_left=0.3):
    """Ids of (id, text, host) rows that stay when lines held by more than `max_documents`
    different documents of a host go. Texts sharing most windows of their own words are one."""
    kept = set()
    for host in {r[2] for r in rows}:
        lines = {i: [tuple(line.split()) for line in t.split("\n") if line.split()] for i, t, h in rows if h == host}
        texts = Counter(line for held in lines.values() for line in set(held))
        common = {line for line, n in texts.items() if n > max_documents}
        own = [set().union(*(windows(x) for x in held if x not in common)) for held in lines.values()]
        same = groups(own, lambda a, b: 2 * len(a & b) > len(a | b))
        documents = {line: len({g for g, held in zip(same, lines.values()) if line in held}) for line in common}
        for i, held in lines.items():
            left = sum(len(x) for x in held if documents.get(x, 0) <= max_documents)
            if left >= min_left * sum(map(len, held)):
                kept.add(i)
    return kept
