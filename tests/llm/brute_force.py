"""Plain restatements of what the text operators return, for small inputs."""

import hashlib
import re

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def components(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            best = min(low[a], low[b])
            changed |= low[a] != best or low[b] != best
            low[a] = low[b] = best
    return low


def chat_digest(turns):
    """(n_turns, turns_sha256, loss_chars, loss_sha256) of [(role, text)] in order."""
    whole = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
    loss = "".join(text or "" for role, text in turns if role == "assistant")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), digest(whole), len(loss), digest(loss)


def vector_groups(rows, threshold):
    """{vec_id: (n_links, component_id)} of [(vec_id, label, embedding)]."""
    usable = [(i, label, np.array(e, float)) for i, label, e in rows
              if label is not None and e is not None and len(e) and all(x is not None for x in e)
              and np.isfinite(np.array(e, float)).all() and np.any(np.array(e, float))]
    links = [(a[0], b[0]) for k, a in enumerate(usable) for b in usable[:k]
             if a[1] == b[1] and len(a[2]) == len(b[2])
             and a[2] @ b[2] / np.linalg.norm(a[2]) / np.linalg.norm(b[2]) >= threshold]
    low = components([i for i, _, _ in rows], links)
    count = {i: 0 for i in low}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], low[i]) for i in low}


def simhash(text, shingle=3):
    words = WORD.findall(lower_ascii(text))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def text_groups(texts, max_bits=2):
    """{doc_id: (fingerprint, component_id)} of {doc_id: text}."""
    prints = {i: simhash(t) for i, t in texts.items()}
    by_print = {}
    for i, value in prints.items():
        by_print.setdefault(value, []).append(i)
    values = list(by_print)
    links = [(ids[0], i) for ids in by_print.values() for i in ids]
    array = np.array(values, np.uint64)
    for k, value in enumerate(values):
        near = np.flatnonzero(np.bitwise_count(array[:k] ^ np.uint64(value)) <= max_bits)
        links += [(by_print[value][0], by_print[values[j]][0]) for j in near]
    low = components(list(texts), links)
    return {i: (f"{prints[i]:016x}", low[i]) for i in texts}


def base_spans(text):
    """[(kind, start, end)] by the plain patterns."""
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        total = 0
        for i, d in enumerate(reversed(digits(s))):
            d = int(d) * (1 + i % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(s)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, good in rules for m in re.finditer(pattern, text) if good(m.group())]


def source_targets(sizes, weights=(1, 2, 3), most=3):
    """{source: target words} of {source: words}, excess shared again until none is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return {**share, **{s: most * sizes[s] for s in capped}}
        capped |= over
