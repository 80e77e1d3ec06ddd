"""Secrets in texts, found by reading assignments.

Fixed formats (a secret's name and a value, cloud access keys, long hexadecimal strings)
are found by rules and always reported.  Beyond them, source code and configuration are
read as assignments: a name, a sign and a value of literals and other names, in the
syntax of programming languages, .env and .ini files, YAML and JSON.  Literals are
constants: a name that is assigned another name stands for its literals too.  So a
literal is judged by every name it reaches, and by whether it looks like a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
Span = tuple[str, int, int]

_RULES = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24))

# A name and its sign; names start where no other name is going on, so a text is read once.
_TARGET = re.compile(r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["'\]]{0,2}[ \t]*+(?::=|=>|[:=](?![=:]))[ \t]*+""")
# A literal in quotes, or a bare word: a name or a literal without quotes.
_VALUE = re.compile(r'''(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\[^\n])*+)(?P=quote)'''
                    r'''|(?P<bare>[^\s"'`,;(){}\[\]<>]++)(?!\()''')
_PLUS = re.compile(r"[ \t]*+\+[ \t]*+")
_NAME = re.compile(r"[A-Za-z_$][\w.$]*\Z")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How sure a name is to hold a secret, by its last words.
NAMES = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 0.8, "passphrase": 1.0, "passcode": 0.9, "secret": 1.0,
         "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7, "authorization": 0.8,
         "bearer": 0.8, "pin": 0.6}
# A key is a secret if one of these words stands before it.
KEYS_OF = frozenset("access account api app auth client encryption master private secret service shared signing".split())
# Parts of values that stand in for a secret.
_STAND_IN = re.compile(r"\$\{|\{\{|%\(|<|\*\*\*|x{4}|change.?me|example|placeholder|your.|dummy|redacted|\bnone\b|\bnull\b",
                       re.IGNORECASE)
SHORTEST_SECRET = 6
# Score from which a literal is reported.
THRESHOLD = 0.5


def rule_spans(text: str) -> list[Span]:
    """Matches of the fixed formats, by start, then by kind in the order of KINDS."""
    found = [(kind, *m.span()) for kind, pattern, group, least in _RULES for m in pattern.finditer(text)
             if m.end(group) - m.start(group) >= least]
    return ordered(found)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def name_score(name: str) -> float:
    """How likely a name is that of a secret, from 0 to 1: db_password is one, password_length is not."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    while parts and parts[-1].isdigit():
        parts.pop()
    if not parts:
        return 0.0
    if parts[-1] == "key":
        return 0.9 if KEYS_OF.intersection(parts[:-1]) else 0.0
    return NAMES.get(parts[-1], 0.0)


def literal_score(value: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: varied characters, no plain words, no stand-in."""
    if len(value) < SHORTEST_SECRET or _STAND_IN.search(value):
        return 0.0
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9 ]"))
    if kinds < 2 or " " in value and kinds < 3:
        return 0.4 if quoted and " " not in value else 0.0
    sample = value[:200]
    variety = -sum(n / len(sample) * log2(n / len(sample)) for n in map(sample.count, set(sample)))
    return min(1.0, variety / 2.5) * (1.0 if quoted or re.search("[0-9]", value) else 0.5)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int, bool]], list[str]]]:
    """Name, literals as (start, end, quoted) and other names of every assignment, in order.

    A value may join several parts by plus signs.  Bare words are both: a name if one
    of that name was assigned, else a literal.
    """
    at = 0
    while target := _TARGET.search(text, at):
        at = target.end()
        literals, names = [], []
        while value := _VALUE.match(text, at):
            at = value.end()
            if value["quote"]:
                literals.append((*value.span("quoted"), True))
            else:
                bare = value["bare"]
                if _NAME.match(bare):
                    names.append(bare)
                literals.append((*value.span("bare"), False))
            plus = _PLUS.match(text, at)
            if not plus:
                break
            at = plus.end()
        yield target[1], literals, names


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Literals that reach a sensitive name and look like secrets, in order."""
    known = list(assignments(text))
    first = {name: i for i, (name, _, _) in reversed(list(enumerate(known)))}
    found = []
    # How sensitive the names are that a name's value goes to before the name is assigned again.
    reaches: dict[str, float] = {}
    for i, (name, literals, names) in reversed(list(enumerate(known))):
        sure = max(name_score(name), reaches.pop(name, 0.0))
        if not sure:
            continue
        constants = {other for other in names if first.get(other, i) < i}
        for other in constants:
            reaches[other] = max(sure, reaches.get(other, 0.0))
        found += [(start, end) for start, end, quoted in literals
                  if (quoted or text[start:end] not in constants)
                  and sure * literal_score(text[start:end], quoted) >= THRESHOLD]
    return sorted(found)


def secret_spans(text: str, rules: list[Span]) -> list[Span]:
    """``rules``, the text's rule spans, and all literals assigned to sensitive names that touch none of them."""
    added, covered, i = [], 0, 0
    for start, end in assigned_secrets(text):
        # Rule spans come by start, literals too and apart from each other.
        while i < len(rules) and rules[i][1] < end:
            covered = max(covered, rules[i][2])
            i += 1
        if covered <= start:
            added.append(("assign", start, end))
    return ordered(rules + added)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text.

    ``docs`` has doc_id and text.  Returns doc_id, rule_spans and spans: arrays of (kind,
    start, end) in code points, end exclusive, by start, then kind (assign, access, hex).
    ``spans`` holds the rule spans and the literals that assignments show to be secrets.
    A NULL text counts as empty and has none; repeated rows are all returned.
    """
    span_type = "array<struct<kind:string,start:long,end:long>>"

    @F.pandas_udf(f"rule_spans {span_type}, spans {span_type}")
    def find(text: pd.Series) -> pd.DataFrame:
        rules = [rule_spans(t) for t in text]
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame({"rule_spans": list(map(named, rules)),
                             "spans": [named(secret_spans(t, found)) for t, found in zip(text, rules)]})

    return docs.select("doc_id", find(F.coalesce("text", F.lit(""))).alias("f")).select(
        "doc_id", "f.rule_spans", "f.spans")


def span_line(spans: str) -> Column:
    """A column of spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
