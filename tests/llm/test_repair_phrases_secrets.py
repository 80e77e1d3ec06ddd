"""Conversation repair, phrase collocations and secret scans against plain restatements, on small made-up rows."""

import heapq
import random
import re
import time
from collections import Counter

import brute_force as plain
import numpy as np
import pytest

from fanpulse.llm import phrases, repair, secret_scan

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """(cost, audit) by trying all edits, cheapest first, for [(role initial, fault)]."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(out):
            return cost, audit
        # What may follow depends on the last turn alone.
        if (at, out[-1:]) in done or len(out) > 2 * len(rows) + 2:
            continue
        done.add((at, out[-1:]))
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(rows):
            initial, fault = rows[at]
            steps.append((3, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps += [(extra, "K", at + 1, initial or "?")] + [(2 + extra, "R", at + 1, r) for r in "ua" if r != initial]
        for more, edit, then, role in steps:
            if not role or (out[-1:] + role in ("s", "u", "su", "ua", "au")):
                heapq.heappush(queue, (cost + more, audit + edit, then, out + role))
    raise AssertionError("nothing repairs the rows")


def test_cheapest_repair():
    chosen = random.Random(1)
    for _ in range(1500):
        rows = [(chosen.choice(["s", "u", "a", "u", "a", "x", ""]), chosen.choice([None, None, None, "blank", "duplicate", "truncated"]))
                for _ in range(chosen.randint(0, 7))]
        assert repair.cheapest_repair(rows) == cheapest(rows), rows


def test_long_conversations_take_linear_time():
    started = time.time()
    cost, audit = repair.cheapest_repair([("u", None), ("a", "truncated"), ("a", None)] * 20_000)
    assert (cost, len(audit)) == (60_000, 60_000)
    assert time.time() - started < 30


def test_repair_conversations(spark):
    # Made-up turns with deliberate faults.
    turns = {1: [(0, "user", "Hi."), (1, "assistant", "Yes!")],
             2: [(0, "assistant", "Hi."), (2, "assistant", "cut off"), (2, "user", "No?"), (2, "user", "No?")],
             3: [(None, "system", "Be kind."), (4, None, "What?"), (5, "assistant", None), (6, "assistant", " \t")],
             4: [(0, "user", "")], 5: [(None, "system", "x.")]}
    rows = [(c, t, role, text, "extra") for c, of in turns.items() for t, role, text in of]
    random.Random(2).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rows string")
    found = {r["conv_id"]: (*tuple(r)[1:8], [tuple(t) for t in r["turns"]]) for r in repair.repair_conversations(frame).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Yes!")]),
        2: (1, 0, 1, 1, 2, 8, "RKKDI", [("user", "Hi."), ("assistant", "cut off"), ("user", "No?"), ("assistant", "")]),
        3: (0, 2, 0, 0, 3, 10, "KIRDD", [("system", "Be kind."), ("user", ""), ("assistant", "What?")]),
        4: (0, 1, 0, 0, 0, 3, "D", []),
        5: (0, 0, 0, 0, 0, 3, "D", [])}
    assert repair.repair_conversations(frame.limit(0)).count() == 0


def plain_phrases(rows, least, top):
    """Rows of top_phrases by counting every phrase of [(lang, text)]."""
    counts = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain.lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            count[""] += len(words)
            count.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        often = {tuple(p.split(" ")): n for p, n in count.items() if " " in p and n >= least}
        ranked = []
        for words, a in often.items():
            if any(len(w) > len(words) and 2 * n >= a and words in (w[:2], w[1:]) for w, n in often.items()):
                continue
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            l, r = min(cuts, key=lambda cut: 10 ** 6 * a * a // (cut[0] * cut[1]))
            ranked.append((-(10 ** 6 * a * a // (l * r)), -a, " ".join(words).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, count[""], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [3_000_000, 500])
def test_top_phrases(spark, monkeypatch, size):
    monkeypatch.setattr(phrases, "COUNTED_WORDS", size)
    monkeypatch.setattr(phrases, "TABLE_BITS", 1 << 12)
    chosen = random.Random(3)
    words = "the of THE river é É under stones 12 a b x\x00 日本".split(" ")
    rows = [(chosen.choice(["en", None, "de", "und"]), "".join(
        chosen.choice(words) + chosen.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"])
        for _ in range(chosen.randint(0, 80)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", "one two"), ("en", "the the the " * 400)] + rows[:3]
    frame = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n long")
    for top in (2000, 5):
        found = sorted(map(tuple, phrases.top_phrases(frame, 4, top).collect()))
        assert found == plain_phrases(rows, 4, top)
    assert phrases.top_phrases(frame.limit(0)).count() == 0


def plain_secrets(text):
    """[(start, kind number, end)] by the plain patterns."""
    rules = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 6, re.I | re.A),
             ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20, 0), ("[0-9a-f]+", lambda m: len(m[0]) >= 24, 0)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, good, flags) in enumerate(rules)
                  for m in re.finditer(pattern, text, flags) if good(m))


def test_secret_rules():
    # Made-up texts of parts that the patterns are about.
    chosen = random.Random(4)
    parts = ["token", "Secret", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "abc", "0123456789ab", "é", "ſecret"]
    for _ in range(3000):
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 25)))
        found = [(start, secret_scan.KINDS.index(kind), end) for kind, start, end in secret_scan.rule_spans(text)]
        assert found == plain_secrets(text), text


@pytest.mark.parametrize("text, expected", [
    # Made-up credentials.
    ("password = 'p@ss-w0rd!9'", ["p@ss-w0rd!9"]),
    ('k = "Zx81$kk-Qp"\nname = "river"\npassphrase = k', ["Zx81$kk-Qp"]),
    ('k = "Zx81$kk-Qp"; k = "other thing"; passphrase = k', []),
    ('a = "Zx81$kk-Qp"\nb = a\ndb.credentials = b', ["Zx81$kk-Qp"]),
    ('{"client": {"signingKey": "uT5!mnq/88s"}}', ["uT5!mnq/88s"]),
    ("export DB_PASS=$up3rS3cret", ["$up3rS3cret"]),
    ('pwd = "ab1$" + "Cd2%ef"', ["Cd2%ef"]),
    ("passphrase: ${FROM_VAULT_1}", []), ('pwd = os.getenv("DB_PWD_1")', []), ("password_length = 123456", []),
    ("Note: the key: walk under seven stones. The pass: closed until 2031.", []), ("pin == 'Zx81$kk-Qp'", []), ("", []),
])
def test_assigned_secrets(text, expected):
    assert [text[a:b] for a, b in secret_scan.assigned_secrets(text)] == expected


def test_find_secrets(spark):
    texts = ["token = 'abcdef123'", "pwd = 'Zx81$kk-Qp' " + "0a" * 20, None, "", "x" * 300_000, "a=b;" * 50_000 + "pwd=q1$w2e3r"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id long, text string, spans int")
    started = time.time()
    found = secret_scan.find_secrets(frame).collect()
    assert time.time() - started < 60 and len(found) == 7
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found}
    assert spans == {0: [("assign", 0, 18)], 1: [("assign", 7, 17), ("hex", 19, 59)], 2: [], 3: [], 4: [],
                     5: [("assign", 200_004, 200_012)]}
    assert secret_scan.find_secrets(frame.limit(0)).count() == 0
