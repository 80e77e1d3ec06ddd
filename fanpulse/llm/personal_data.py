"""Personal data: spans of e-mail addresses, IP addresses, card and phone numbers.

Fixed formats are found by rules and always reported.  Other spellings (an
address written with "at" and "dot", a number without its plus, digits grouped
with dots) are proposed by generous patterns and judged by boosted trees on
format and context.  The trees learn from the corpus itself: spans that the rules
found, respelled the way people disguise them, against digit strings that are
nobody's data.  The score above which a span counts is calibrated for precision.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.texts import hash_share, sample_key
from fanpulse.llm.trees import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")
# Documents looked through for examples to learn from, and documents whose spans are used, about.
SAMPLED_DOCUMENTS = 60_000
TRAINING_DOCUMENTS = 2_000
SPANS_PER_DOCUMENT = 20
# Characters on each side of a span that training sees.
SURROUNDINGS = 40
# Candidates scored at once.
SCORED_SPANS = 20_000
# Share of accepted spans that must be right on the calibration half.
PRECISION = 0.995

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

_LOOSE_LOCAL = re.compile(r"[\w.+-]{1,64}\Z")
_LOOSE_HOST = re.compile(r" ?(?:\[at\]|\(at\)|@| at ) ?[\w-]{1,64}"
                         r"(?:(?: ?(?:\[dot\]|\(dot\)| dot ) ?|\.)[\w-]{1,64}){1,4}", re.I)
_DIGITS = re.compile(r"[0-9]+")
# Digit groups with at most so much between them that they may belong together.
_GROUPS = re.compile(r"[0-9](?:[ ().\-/]{0,3}[0-9]){3,}")
# Digits of the shortest phone number and of the longest card number.
NUMBER_DIGITS = (7, 19)


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans in the fixed formats, by kind in the order of KINDS, then by start."""
    spans: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255
               for p in (part.lstrip("0") for part in m.group().split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = digits_of(m.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(digits_of(m.group())) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _kind(found: str) -> str:
    """The kind that a generously matched span would be."""
    digits = digits_of(found)
    if re.search(r"[A-Za-z]", found):
        return "email"
    if found.count(".") == 3 and re.fullmatch(r"[0-9. ]+", found) and len(digits) <= 12:
        return "ip"
    return "card" if len(digits) >= 16 else "phone"


def _number_spans(text: str) -> Iterator[tuple[int, int]]:
    """Every run of whole digit groups with a plausible number of digits, overlapping ones too.

    An IP address may have fewer digits than any other number.
    """
    fewest, most = NUMBER_DIGITS
    for near in _GROUPS.finditer(text):
        groups = [m.span() for m in _DIGITS.finditer(text, *near.span())]
        for i, (start, _) in enumerate(groups):
            opened = start - (start > 0 and text[start - 1] in "+(")
            digits = 0
            # Each group has a digit at least.
            for place, (first, end) in enumerate(groups[i:i + most]):
                digits += end - first
                if digits > most:
                    break
                if place == 3 and _kind(text[start:end]) == "ip":
                    yield start, end
                elif digits >= fewest:
                    yield opened, end


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found = []
    for m in _LOOSE_HOST.finditer(text):
        name = _LOOSE_LOCAL.search(text[max(0, m.start() - 64):m.start()])
        if name:
            found.append((m.start() - len(name.group()), m.end()))
    if _DIGIT.search(text):
        found += _number_spans(text)
    return [(_kind(text[a:b]), a, b) for a, b in found]


def span_features(text: str, span: Span) -> list[float]:
    """Format of a candidate and what stands around it."""
    kind, start, end = span
    found, digits = text[start:end], digits_of(text[start:end])
    groups = [len(g) for g in re.findall(r"[0-9]+", found)]
    numbers = [int(g) for g in re.findall(r"[0-9]+", found)] or [0]
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    words = re.findall(r"[a-z]+", text[max(0, start - 30):start].lower())
    return [KINDS.index(kind), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
            groups[-1] if groups else 0, len(set(found) - set("0123456789")), found.count("."), found.count("-"),
            found.count(" "), "(" in found, found.startswith("+"), min(max(numbers), 1e6),
            len(digits) > 1 and passes_luhn(digits), before.isalnum() or before in ("$", "#", "=", '"', "_", "."),
            after.isalnum() or after in ("%", '"', "_"), sum(c.isalpha() for c in found) / len(found),
            "@" in found, bool(re.search(r"[\[(]", found)),
            any(w in ("call", "phone", "tel", "mobile", "fax", "card", "visa", "mail", "email", "contact") for w in words)]


def _respelled(kind: str, found: str, random: Random) -> str:
    """One of the ways in which people write this kind of data to get past filters."""
    if kind == "email":
        at, dot = random.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("@", " dot "),
                                 (" [at] ", "."), ("(at)", ".")])
        name, host = found.split("@", 1)
        return name + at + host.replace(".", dot)
    digits = digits_of(found)
    if kind == "ip":
        return found.replace(".", " . ")
    if kind == "card":
        # Plain forms too: rules miss a card that stands right beside other digits.
        mark = random.choice([".", "/", " - ", " ", "-", ""])
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return random.choice([f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}",
                          f"{digits[-10:-7]}.{digits[-7:-4]}.{digits[-4:]}"])


def _harmless(random: Random) -> str:
    """A digit string or phrase that is nobody's personal data."""
    number = lambda n: "".join(random.choice("0123456789") for _ in range(n))
    card = number(16)
    while passes_luhn(card):
        card = number(16)
    return random.choice([
        number(random.randint(7, 15)), number(random.randint(20, 25)), f"20{number(2)}-0{number(1)}-1{number(1)} 1{number(1)}:00",
        f"{number(3)}.{number(3)}.{number(3)}", f"19{number(2)}-20{number(2)}", f"1.{number(1)}.{number(1)}.{number(4)}",
        random.choice(["-", " ", ""]).join(card[i:i + 4] for i in range(0, 16, 4)), ".".join(card[i:i + 4] for i in range(0, 16, 4)),
        f"id={number(12)}", f'"{number(9)}f{number(8)}"', f"{number(4)} {number(4)} {number(4)}",
        f"look at the dot {number(7)}", f"more at www.{random.choice(['news', 'shop', 'example'])}.com", f"{number(2)} at {number(1)}.{number(2)}", f"{number(1)},{number(3)},{number(3)}.{number(2)}", f"97{number(1)}-{number(1)}-{number(4)}-{number(4)}-{number(1)}"])


def found_examples(text: str) -> list[tuple[str, str, str, str]]:
    """(kind, text before, span, text after) of the first rule spans of a text."""
    return [(kind, text[max(0, start - SURROUNDINGS):start], text[start:end], text[end:end + SURROUNDINGS])
            for kind, start, end in rule_spans(text)[:SPANS_PER_DOCUMENT]]


class Cover:
    """Stretches of a text that spans take up, in order and apart from each other."""

    def __init__(self, spans: list[Span]):
        self.stretches: list[tuple[int, int]] = []
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if self.stretches and start <= self.stretches[-1][1]:
                self.stretches[-1] = (self.stretches[-1][0], max(end, self.stretches[-1][1]))
            else:
                self.stretches.append((start, end))

    def touches(self, span: Span) -> bool:
        after = bisect_right(self.stretches, span[1], key=lambda s: s[1])
        return after < len(self.stretches) and self.stretches[after][0] < span[2]

    def add(self, span: Span) -> None:
        """Take up a span that touches no other."""
        insort(self.stretches, span[1:])


class SpanJudge:
    """Boosted trees over candidate spans with a calibrated threshold."""

    def __init__(self, trees: BoostedTrees | None, threshold: float = 1.0):
        self.trees, self.threshold = trees, threshold

    @classmethod
    def learn(cls, examples: list[tuple[str, str, str, str]]) -> SpanJudge:
        """Fit on half of the lines made from ``found_examples`` and calibrate on the other half."""
        random, rows, labels = Random(7), [], []
        for kind, left, found, right in examples:
            for inside, label in ((_respelled(kind, found, random), 1), (_harmless(random), 0), (_harmless(random), 0)):
                line = left + inside + right
                for span in candidates(line):
                    if span[1] < len(left) + len(inside) and span[2] > len(left):
                        rows.append(span_features(line, span))
                        labels.append(label and abs(span[1] - len(left)) <= 1 and span[2] == len(left) + len(inside))
        if len(set(labels)) < 2:
            return cls(None)
        rows, labels = np.array(rows, float), np.array(labels, int)
        learned = np.arange(len(rows)) % 2 == 0
        trees = fit_trees(rows[learned], labels[learned], trees=60)
        scores, truth = trees.score(rows[~learned]), labels[~learned]
        order = np.argsort(-scores, kind="stable")
        right = truth[order].cumsum() / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= PRECISION)
        # The best example that must stay out sets the threshold.
        return cls(trees, max([0.5, *scores[order][good[-1] + 1:][:1].tolist()]) if len(good) else 1.0)

    def added_spans(self, text: str, known: list[Span]) -> list[Span]:
        """Accepted candidates that touch no span found by rule and no better candidate."""
        cover = Cover(known)
        found = [s for s in candidates(text) if not cover.touches(s)] if self.trees else []
        good: list[tuple[float, int]] = []
        for first in range(0, len(found), SCORED_SPANS):
            scores = self.trees.score(np.array([span_features(text, s) for s in found[first:first + SCORED_SPANS]], float))
            good += [(-scores[i], first + i) for i in np.flatnonzero(scores > self.threshold)]
        taken, cover = [], Cover([])
        for _, i in sorted(good):
            if not cover.touches(found[i]):
                cover.add(found[i])
                taken.append(found[i])
        return taken


def learn_judge(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> SpanJudge:
    """Learn from documents of a sample that may hold personal data, the same ones in every run."""
    def promising(share: float) -> DataFrame:
        return docs.select("doc_id", "text").where(hash_share(sample_key(), share)).where(
            F.col("text").contains("@") | F.col("text").rlike(r"\+[0-9]|[0-9]{3}"))

    @F.pandas_udf("array<struct<kind:string,left:string,found:string,right:string>>")
    def examples(text: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "left", "found", "right"), e)) for e in found_examples(t)] for t in text],
                         dtype=object)

    # Thinned before anything leaves the tasks, which then send short pieces of texts only.
    share = min(1.0, SAMPLED_DOCUMENTS / max(docs.count(), 1))
    thinned = promising(share * min(1.0, training_documents / max(promising(share).count(), 1)))
    found = thinned.select(sample_key().alias("key"), examples("text").alias("examples")).collect()
    return SpanJudge.learn([tuple(example) for row in sorted(found) for example in row["examples"]])


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    ``docs`` has doc_id and text.  Returns doc_id, rule_spans and spans: arrays of
    (kind, start, end) in code points, end exclusive, by kind (email, ip, card,
    phone), then start.  ``spans`` holds the rule spans and those that the trees
    accept.  A NULL text counts as empty and has none.
    """
    judge = learn_judge(docs)
    span_type = "array<struct<kind:string,start:long,end:long>>"

    @F.pandas_udf(f"rule_spans {span_type}, spans {span_type}")
    def find(text: pd.Series) -> pd.DataFrame:
        rules = [rule_spans(t) for t in text]
        both = [ordered(found + judge.added_spans(t, found)) for t, found in zip(text, rules)]
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame({"rule_spans": list(map(named, rules)), "spans": list(map(named, both))})

    return docs.select("doc_id", find(F.coalesce("text", F.lit(""))).alias("f")).select(
        "doc_id", "f.rule_spans", "f.spans")


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind, as in [EMAIL]; NULL stays NULL."""
    judge = learn_judge(docs)

    @F.pandas_udf("string")
    def clean(text: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return None
            rules = rule_spans(t)
            out, at = [], 0
            for kind, start, end in sorted(rules + judge.added_spans(t, rules), key=lambda s: (s[1], -s[2])):
                if start >= at:
                    out += [t[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            return "".join([*out, t[at:]])
        return text.map(one)

    return docs.withColumn("text", clean("text"))
