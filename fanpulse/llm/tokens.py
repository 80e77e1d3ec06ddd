"""Token counts by a byte-pair tokenizer compiled to a finite-state transducer.

The transducer reads a text character by character and emits, on each
transition, by how many tokens the encoding of the text so far has grown.  It is
deterministic: a state holds the places where a token could still be open, each
with the token before it and its token count relative to the whole prefix.  That
is enough because a sequence of tokens is the encoding of its text exactly when
each neighbouring pair encodes to itself.  States and transitions are compiled
when a text first needs them and kept for later texts, up to a fixed number.

No token spans the border between a character and a following space, so the
transducer is in its start state at every such border whatever came before.
Texts are cut there into chunks; the map of a chunk (end state and token count by
entry state) is then one constant, maps compose by adding counts, and one prefix
sum over all chunks of a batch gives the counts of its texts.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.texts import slices

SPACE = "▁"
START = 0
# States kept in each Python worker; beyond, all compiled parts are dropped and compiled anew as needed.
KEPT_STATES = 500_000
# Chunks kept with their counts in each Python worker, and the longest one kept.
KEPT_CHUNKS = 400_000
KEPT_LENGTH = 40


class TokenCounter:
    """Counts the tokens of texts as a SentencePiece BPE model with byte fallback gives them."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.open_prefixes = {piece[:k] for piece in scores for k in range(1, len(piece))}
        self.chunks: dict[str, int] = {}
        self._forget()

    def _forget(self, state: int | None = None) -> int:
        """Drop everything compiled but the start and ``state``; returns the latter's new number."""
        held = None if state is None else self.states[state]
        self.stable: dict[str, bool] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        # A state is a set of (open text, token before it, tokens before it less tokens so far).
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[START]: START}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        return START if held is None else self._number(held)

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    @classmethod
    def from_model(cls, path: str) -> TokenCounter:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return cls({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))})

    def merge(self, text: str) -> list[str]:
        """The encoding of a short text: join the best-scored neighbours, leftmost first, until none joins."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _is_token(self, text: str) -> bool:
        if text not in self.stable:
            self.stable[text] = text in self.scores and self.merge(text) == [text]
        return self.stable[text]

    def _can_follow(self, before: str, token: str) -> bool:
        if not before:
            return True
        pair = (before, token)
        if pair not in self.neighbours:
            self.neighbours[pair] = self.merge(before + token) == [before, token]
        return self.neighbours[pair]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition from a state by a character: next state and tokens emitted."""
        if char not in self.scores:
            # Characters outside the vocabulary become one token per byte and join nothing.
            return START, len(char.encode())
        token, emitted = next((text + char, count + 1) for text, before, count in self.states[state]
                              if self._is_token(text + char) and self._can_follow(before, text + char))
        still_open = [(text + char, before, count - emitted) for text, before, count in self.states[state]
                      if text + char in self.open_prefixes]
        return self._number(tuple([*still_open, ("", token, 0)])), emitted

    def run(self, text: str) -> int:
        """Feed one chunk to the transducer from its start state and add up what it emits."""
        state, total, moves = START, 0, self.moves
        for char in text:
            move = moves[state].get(char)
            if move is None:
                if len(self.states) > KEPT_STATES:
                    state, moves = self._forget(state), self.moves
                move = moves[state][char] = self._compile(state, char)
            state, emitted = move
            total += emitted
        return total

    def _chunk(self, text: str) -> int:
        count = self.chunks.get(text)
        if count is None:
            count = self.run(text)
            if len(text) <= KEPT_LENGTH and len(self.chunks) < KEPT_CHUNKS:
                self.chunks[text] = count
        return count

    def counts(self, texts: list[str]) -> np.ndarray:
        """Token counts of whole texts, without begin or end tokens; an empty text has none."""
        chunks: list[str] = []
        ends = []
        for text in texts:
            if text:
                text = SPACE + text.replace(" ", SPACE)
                if SPACE + SPACE in text:
                    chunks += re.findall(f"{SPACE}+[^{SPACE}]*", text)
                else:
                    chunks += [SPACE + word for word in text[1:].split(SPACE)]
            ends.append(len(chunks))
        found = list(map(self.chunks.get, chunks))
        if None in found:
            found = [self._chunk(chunk) if count is None else count for chunk, count in zip(chunks, found)]
        prefix = np.concatenate(([0], np.cumsum(np.array(found, np.int64))))[[0, *ends]]
        return np.diff(prefix)


@lru_cache(1)
def _counter(name: str) -> TokenCounter:
    return TokenCounter.from_model(SparkFiles.get(name))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count bytes and tokens of every document's whole text.

    ``docs`` has doc_id and text; ``model_path`` is a SentencePiece BPE model on
    the driver, shipped to the executors with the job.  Returns doc_id, n_bytes,
    n_tokens and over_limit (more than ``limit`` tokens).  A NULL text counts as
    empty and has no tokens.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]

    @F.pandas_udf("long")
    def tokens(text: pd.Series) -> pd.Series:
        counter = _counter(name)
        return pd.Series(np.concatenate([np.zeros(0, np.int64)] + [counter.counts(part) for _, part in slices(text)]))

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
