"""Hidden Markov language model trained by Baum-Welch over the whole corpus.

Words follow latent states: each state has its own word distribution and the
states follow one another with learned probabilities.  Every word has expected
counts per state of its own.  Each block of texts sends out those of its distinct
words, and gets back their sums over all blocks; only those of frequent words are
sent to all tasks, which saves most of the exchange and changes no result.  A word's chance in a state is its
smoothed corpus frequency times how much likelier the state is with it than
overall.  Few or no occurrences are filled up by words with the same last two bytes.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm.texts import crc_fold, lower_words, sample_rows, slices
from fanpulse.session import materialize_removable

# Words whose state counts are sent to all tasks at most.
FREQUENT_WORDS = 65_536
# Classes of words by their last two bytes, and by the whole word for the first guess.
ENDINGS = 64
GUESS_CLASSES = 16_384
# Occurrences that a word's class counts for.
CLASS_WEIGHT = 1.0
STATES = 8
ITERATIONS = 2
# Documents that set the first guess of the states, about.
SEED_DOCUMENTS = 400
# Words per stretch in training, and stretches that run side by side.
STRETCH = 64
STRETCHES = 5_000
# Added to each word count, as in the baseline.
SMOOTHING = 0.1
# The end of a text is a token of its own; no word is empty.
END = b""
FLUSH_WORDS = 400_000
# Text of a block: larger blocks repeat fewer words among them.
BLOCK_BYTES = 16_000_000


@dataclass
class HiddenMarkov:
    start: np.ndarray      # state
    move: np.ndarray       # state x next state
    emit: np.ndarray       # symbol x state, up to a factor per symbol

    def log_likelihood(self, texts: list[list[int]]) -> np.ndarray:
        """Natural log probability of each symbol sequence, by the scaled forward recursion."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([np.zeros(0, np.int64), *[np.array(texts[i], np.int64) for i in order]])
        lengths = lengths[order]
        begins = np.cumsum(lengths) - lengths
        running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        total = np.zeros(len(texts))
        ahead = np.tile(self.start, (len(texts), 1))
        for step, count in enumerate(running):
            # Texts are sorted by length, so those still running come first.
            ahead = ahead[:count] * self.emit[flat[begins[:count] + step]]
            scale = ahead.sum(axis=1)
            total[:count] += np.log(scale)
            ahead = (ahead / scale[:, None]) @ self.move
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected_counts(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected emissions (symbol x state) and moves for stretches (stretch x STRETCH, -1 after the end)."""
        count, steps, states = len(symbols), symbols.shape[1], len(self.start)
        emitted = np.where(symbols[..., None] >= 0, self.emit[symbols], 1.0)
        ahead = np.empty((steps, count, states))
        state = np.tile(self.start, (count, 1))
        for t in range(steps):
            state = (state if t == 0 else state @ self.move) * emitted[:, t]
            state /= state.sum(axis=1, keepdims=True)
            ahead[t] = state
        moves, behind = np.zeros((states, states)), np.ones((count, states))
        for t in range(steps - 1, -1, -1):
            chance = ahead[t] * behind
            chance /= chance.sum(axis=1, keepdims=True)
            if t:
                after = emitted[:, t] * behind
                reached = (ahead[t - 1] @ self.move * after).sum(axis=1, keepdims=True)
                weighted = np.where(symbols[:, t, None] >= 0, ahead[t - 1] / reached, 0)
                moves += weighted.T @ after * self.move
                behind = after @ self.move.T
                behind /= behind.sum(axis=1, keepdims=True)
            ahead[t] = chance
        real = symbols.T >= 0
        read, chances = symbols.T[real], ahead[real]
        uses = np.stack([np.bincount(read, chances[:, k], len(self.emit)) for k in range(states)], axis=1)
        return uses, moves


@dataclass
class WordStates:
    """What all tasks know of the model; the state counts of other words come with each block."""
    share: np.ndarray      # state: of all words
    move: np.ndarray       # state x next state
    classes: np.ndarray    # class x state: share of the states in the class
    by_ending: bool
    frequent: np.ndarray   # frequent word x state: how much likelier the state is with the word

    def lift(self, words: list[bytes], uses: np.ndarray) -> np.ndarray:
        """How much likelier each state is with each word than overall."""
        held = self.classes[[crc32(word[-2:] if self.by_ending else word) % len(self.classes) for word in words]]
        held = held.reshape(len(words), len(self.share))
        return (uses + CLASS_WEIGHT * held) / (uses.sum(axis=1, keepdims=True) + CLASS_WEIGHT) / self.share

    def model(self, words: list[bytes], uses: np.ndarray) -> HiddenMarkov:
        """The model over the frequent words, then ``words``."""
        return HiddenMarkov(self.share, self.move, np.concatenate([self.frequent, self.lift(words, uses)]))


def _shares(uses: np.ndarray, overall: np.ndarray) -> np.ndarray:
    return (uses + overall) / (uses.sum(axis=1, keepdims=True) + 1)


def _first_guess(texts: list[list[bytes]], frequent: list[bytes], states: int) -> WordStates:
    """States from a clustering of a few documents by the words they hold."""
    texts = texts or [[END]]
    held = np.zeros((len(texts), GUESS_CLASSES), np.float32)
    for row, text in zip(held, texts):
        np.add.at(row, [crc32(word) % GUESS_CLASSES for word in text], 1)
    unit = np.sqrt(held / held.sum(axis=1, keepdims=True))
    centres = [0]
    while len(centres) < min(states, len(texts)):
        centres.append(int((unit @ unit[centres].T).max(axis=1).argmin()))
    middle = unit[centres]
    for _ in range(10):
        nearest = (unit @ middle.T).argmax(axis=1)
        middle = np.stack([unit[nearest == k].mean(axis=0) if (nearest == k).any() else middle[k]
                           for k in range(len(middle))])
        middle /= np.sqrt((middle ** 2).sum(axis=1, keepdims=True))
    uses = np.stack([held[nearest == k % len(middle)].sum(axis=0) + 1e-3 for k in range(states)], axis=1).astype(float)
    share = uses.sum(axis=0) / uses.sum()
    move = np.full((states, states), 1.0) + np.eye(states) * 50 * states
    guess = WordStates(share, move / move.sum(axis=1, keepdims=True), _shares(uses, share), False, np.empty((0, states)))
    guess.frequent = guess.lift(frequent, np.zeros((len(frequent), states)))
    return guess


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word and the end occur in ``texts`` (binary column text): word, count."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        flush = lambda: pd.DataFrame({"word": list(seen.keys()), "count": list(seen.values())})
        for batch in batches:
            for _, part in slices(batch["text"], 1_000_000):
                for text in part:
                    seen.update(lower_words(text))
                seen[END] += len(part)
                if len(seen) > FLUSH_WORDS:
                    yield flush()
                    seen.clear()
        if seen:
            yield flush()

    return texts.select("text").mapInPandas(count, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


def _squeeze(numbers: np.ndarray) -> bytes:
    """Word numbers as compressed bytes.  The upper bytes are mostly zero, so equal ranks lie together."""
    squeezer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return squeezer.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()) + squeezer.flush()


def _unsqueeze(squeezed: bytes) -> np.ndarray:
    ranks = np.frombuffer(zlib.decompress(squeezed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(ranks.T).view("<u4").ravel().astype(np.int64)


def encode_blocks(texts: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Blocks of whole texts as word numbers: frequent words first, then the block's other words, listed in ``others``."""
    known = texts.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(frequent)})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = known.value
        for batch in batches:
            for first, part in slices(batch["text"], BLOCK_BYTES):
                others: dict[bytes, int] = {}
                rows = []
                for text in part:
                    words = [*lower_words(text), END]
                    found = list(map(numbers.get, words))
                    if None in found:
                        found = [others.setdefault(w, len(numbers) + len(others)) if s is None else s
                                 for w, s in zip(words, found)]
                    rows.append(np.array(found, np.uint32))
                # Sorted words compress well.
                listed = sorted(others)
                renumbered = np.arange(len(numbers) + len(others))
                renumbered[[others[word] for word in listed]] = np.arange(len(numbers), len(renumbered))
                here = slice(first, first + len(part))
                yield pd.DataFrame({
                    "ids": [batch["doc_id"].iloc[here].tolist()],
                    "held_out": [batch["held_out"].iloc[here].to_numpy(bool).tobytes()],
                    "sizes": [np.array([len(row) for row in rows], np.int64).tobytes()],
                    "words": [_squeeze(renumbered[np.concatenate(rows)])],
                    "others": [zlib.compress(b" ".join(listed), 1)]})

    blocks = texts.select(F.col("doc_id").cast("string").alias("doc_id"), "held_out", "text").mapInPandas(
        encode, "ids array<string>, held_out binary, sizes binary, words binary, others binary")
    return _write(blocks.withColumn("block", F.monotonically_increasing_id()))[0]


def _texts_of(block: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
    """Word numbers of each text of a block, and which texts are held out."""
    return (np.split(_unsqueeze(block["words"]), np.frombuffer(block["sizes"], np.int64).cumsum()[:-1]),
            np.frombuffer(block["held_out"], bool))


def _others_of(block: pd.Series) -> list[bytes]:
    # No word holds white space.
    return zlib.decompress(block["others"]).split()


# Counts per state travel as their sum and the roots of the states' shares, four to a number.
def _packed_names(states: int) -> list[str]:
    return [f"p{i}" for i in range(-(-states // 4))]


def pack(uses: np.ndarray) -> dict[str, np.ndarray]:
    """Columns ``count``, ``p0``, ``p1``, ... for counts per state (row x state)."""
    count, names = uses.sum(axis=1), _packed_names(uses.shape[1])
    roots = np.zeros((len(uses), 4 * len(names)), "<u2")
    roots[:, :uses.shape[1]] = np.rint(np.sqrt(uses / np.maximum(count, 1e-300)[:, None]) * 0xFFFF)
    return {"count": count, **dict(zip(names, roots.view("<i8").T))}


def unpack(rows: pd.DataFrame, states: int) -> np.ndarray:
    packed = np.ascontiguousarray(rows[_packed_names(states)].to_numpy("<i8"))
    shares = packed.view("<u2")[:, :states].astype(float) ** 2
    return shares * (rows["count"].to_numpy(float) / np.maximum(shares.sum(axis=1), 1))[:, None]


def _pack_columns(uses: list[Column], count: Column) -> list[Column]:
    """What ``pack`` does, for columns."""
    root = lambda k: F.shiftleft(
        F.round(F.sqrt(uses[k] / F.greatest(count, F.lit(1e-300))) * 0xFFFF).cast("long"), 16 * (k % 4))
    return [reduce(Column.bitwiseOR, [root(k) for k in range(4 * i, min(4 * i + 4, len(uses)))]).alias(name)
            for i, name in enumerate(_packed_names(len(uses)))]


def _unpacked(rows: DataFrame, states: int) -> DataFrame:
    """``rows`` with the counts per state as columns s0, s1, ..."""
    share = lambda k: F.pow(F.shiftrightunsigned(f"p{k // 4}", 16 * (k % 4)).bitwiseAND(F.lit(0xFFFF)).cast("double"), 2)
    rows = rows.withColumns({f"s{k}": share(k) for k in range(states)})
    factor = F.col("count") / F.greatest(sum(F.col(f"s{k}") for k in range(states)), F.lit(1.0))
    return rows.withColumn("factor", factor).withColumns(
        {f"s{k}": F.col(f"s{k}") * F.col("factor") for k in range(states)}).drop("factor", *_packed_names(states))


def _write(table: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Write an intermediate table and free the shuffle files that only it needed, where Spark can."""
    conf = table.sparkSession.conf
    wanted = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
              "spark.sql.parquet.compression.codec": "zstd"}
    before = {key: conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:
        return materialize_removable(table)
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def _with_state_counts(blocks: DataFrame, table: DataFrame, states: int, work, schema: str) -> DataFrame:
    """Call ``work(block, uses)`` for each block with the corpus-wide state counts of its other words."""
    def one(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        # A block has one row, and ``found`` one for each of its other words.
        uses = np.empty((len(found), states))
        uses[found["place"].to_numpy(np.int64)] = unpack(found, states)
        return work(block.iloc[0], uses)

    found = table.select("block", "place", "count", *_packed_names(states))
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(one, schema)


def _add_up(expected: DataFrame, states: int) -> DataFrame:
    """Corpus-wide state counts for each word of each block: every row of a word gets the word's sums.

    A word has a row per block that holds it, ``holders`` in all.  Words that most
    blocks hold are frequent and not among them.  Rows are packed until they are with their word.
    """
    rows = _unpacked(expected.where("word is not null").select("word", "block", "place", "count", *_packed_names(states))
                     .repartition("word"), states)
    word = Window.partitionBy("word")
    sums = rows.select("word", "block", "place", F.count(F.lit(1)).over(word).alias("holders"),
                       F.sum("count").over(word).alias("count"),
                       *[F.sum(f"s{k}").over(word).alias(f"s{k}") for k in range(states)])
    return sums.select("block", "place", "holders", (F.crc32(F.substring("word", -2, 2)) % ENDINGS).alias("ending"),
                       F.round("count").alias("count"),
                       *_pack_columns([F.col(f"s{k}") for k in range(states)], F.col("count")))


def train(blocks: DataFrame, guess: WordStates, frequent: list[bytes], iterations: int) -> tuple[WordStates, DataFrame]:
    """Baum-Welch over all texts that are not held out: each iteration adds up every word's expected counts.

    Returns the model and the state counts of each block's other words (see ``_add_up``).
    """
    spark, states = blocks.sparkSession, len(guess.share)
    schema = "block long, place int, word binary, count double, " + ", ".join(
        f"{name} long" for name in _packed_names(states))
    model, table, remove_table = guess, None, None
    for _ in range(iterations):
        current = spark.sparkContext.broadcast(model)

        def expect(block: pd.Series, known: np.ndarray, current=current) -> pd.DataFrame:
            others, shared = _others_of(block), len(current.value.frequent)
            hmm = current.value.model(others, known)
            uses, moves = np.zeros(hmm.emit.shape), np.zeros(hmm.move.shape)
            # Stretches may span texts: the end is a symbol, so models learn to leave it.
            flat = np.concatenate([np.zeros(0, np.int64), *[t for t, out in zip(*_texts_of(block)) if not out]])
            padded = np.full(-(-len(flat) // STRETCH) * STRETCH, -1)
            padded[:len(flat)] = flat
            stretches = padded.reshape(-1, STRETCH)
            for first in range(0, len(stretches), STRETCHES):
                more_uses, more_moves = hmm.expected_counts(stretches[first:first + STRETCHES])
                uses += more_uses
                moves += more_moves
            used = np.flatnonzero(uses[:shared].any(axis=1))
            # Frequent words and moves travel without a word: by number, and by state below zero.
            return pd.DataFrame({
                "block": block["block"],
                "place": np.concatenate([-1 - np.arange(states), used, np.arange(len(others))]),
                "word": [None] * (states + len(used)) + others,
                **pack(np.concatenate([moves, uses[used], uses[shared:]]))})

        def expect_first(batches: Iterator[pd.DataFrame], expect=expect) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, block in batch.iterrows():
                    yield expect(block, np.zeros((len(_others_of(block)), states)))

        # The first guess knows words by their class alone.
        expected, remove_expected = _write(blocks.mapInPandas(expect_first, schema) if table is None
                                           else _with_state_counts(blocks, table, states, expect, schema))
        if remove_table:
            remove_table()
        table, remove_table = _write(_add_up(expected, states))
        model = _model_of(expected, table, frequent, states)
        remove_expected()
        current.unpersist()
    return model, table


def _model_of(expected: DataFrame, table: DataFrame, frequent: list[bytes], states: int) -> WordStates:
    """The model that expected counts make: of frequent words and moves, and the sums of all other words."""
    columns = [f"s{k}" for k in range(states)]
    top = _unpacked(expected.where("word is null"), states).groupBy("place").agg(
        *[F.sum(c).alias(c) for c in columns]).toPandas()
    known, moves = np.zeros((len(frequent), states)), np.full((states, states), 0.1)
    is_word = top["place"] >= 0
    known[top["place"][is_word]] = top.loc[is_word, columns]
    moves[-1 - top["place"][~is_word]] += top.loc[~is_word, columns]

    # Sums that give each state's share once words are smoothed by their class.
    weight = (F.col("count") + SMOOTHING) / (F.col("count") + CLASS_WEIGHT)
    sums = _unpacked(table.where("count > 0"), states).groupBy("ending").agg(
        F.sum(weight / F.col("holders")).alias("weight"), *[F.sum(F.col(c) / F.col("holders")).alias(c) for c in columns],
        *[F.sum(weight * F.col(c) / F.col("holders")).alias(f"w{c}") for c in columns]).toPandas()
    uses, weights, weighted = np.zeros((ENDINGS, states)), np.zeros(ENDINGS), np.zeros(states)
    uses[sums["ending"]], weights[sums["ending"]] = sums[columns], sums["weight"]
    weighted += sums[[f"w{c}" for c in columns]].to_numpy(float).sum(axis=0)
    counts = known.sum(axis=1)
    held, endings = counts > 0, np.array([crc32(word[-2:]) % ENDINGS for word in frequent])
    known_weights = np.where(held, (counts + SMOOTHING) / (counts + CLASS_WEIGHT), 0)
    np.add.at(uses, endings, known)
    np.add.at(weights, endings, known_weights)
    weighted += known_weights @ known

    overall = (uses.sum(axis=0) + 1e-3) / (uses.sum() + 1e-3 * states)
    classes = _shares(uses, overall)
    share = weighted + CLASS_WEIGHT * weights @ classes + SMOOTHING * overall
    model = WordStates(share / share.sum(), moves / moves.sum(axis=1, keepdims=True), classes, True, np.empty((0, states)))
    model.frequent = model.lift(frequent, known)
    return model


def score_texts(docs: DataFrame, key_folds: int = 10, held_out_fold: int = 0, states: int = STATES,
                iterations: int = ITERATIONS) -> DataFrame:
    """Score every whole text with the language model and with smoothed word frequencies.

    ``docs`` has doc_id and text.  Both models learn from documents outside the
    held-out fold of doc_id.  Tokens are words with A-Z lower-cased, then one end.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (sum of log10((count + 0.1) / (all + 0.1 (words + 1))))
    and score (log10 probability of the text under the hidden Markov model).  A NULL
    text counts as empty: its only token is the end.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
                        (crc_fold(F.col("doc_id"), key_folds) == held_out_fold).alias("held_out"))
    training = texts.where(~F.col("held_out"))
    counts, remove_counts = _write(word_counts(training))
    total, words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    # Words are frequent from the lowest level of counts on that keeps them within their bound.
    level = F.floor(F.log2("count") * 16).cast("int")
    lowest, held = 1 << 20, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        lowest = row["level"]
    is_frequent = (level >= lowest) | (F.length("word") == 0)
    top = counts.where(is_frequent).toPandas().sort_values(["count", "word"], ascending=[False, True], ignore_index=True)
    remove_counts()
    frequent = list(map(bytes, top["word"]))
    logs = np.log10(top["count"].to_numpy(float) + SMOOTHING)
    if END not in frequent:
        # Without any text to learn from.
        frequent, logs = [END], np.log10([SMOOTHING])
    seeds = [[*lower_words(row["text"]), END]
             for row in sorted(sample_rows(training.select("doc_id", "text"), SEED_DOCUMENTS).collect())]
    blocks = encode_blocks(texts, frequent)
    model, table = train(blocks, _first_guess(seeds, frequent, states), frequent, iterations)
    known = docs.sparkSession.sparkContext.broadcast((model, logs))
    all_log = float(np.log10(total + SMOOTHING * (words + 1)))

    def score(block: pd.Series, uses: np.ndarray) -> pd.DataFrame:
        shared, frequent_logs = known.value
        rows, held_out = _texts_of(block)
        # A word's state counts add up to its corpus count.
        seen = np.rint(uses.sum(axis=1))
        word_logs = np.concatenate([frequent_logs, np.log10(seen + SMOOTHING)]) - all_log
        is_known = np.concatenate([np.full(len(frequent_logs), total > 0), seen > 0])
        base = np.array([word_logs[row].sum() for row in rows])
        return pd.DataFrame({
            "doc_id": block["ids"], "held_out": held_out, "n_tokens": [len(row) for row in rows],
            "n_known": [int(is_known[row].sum()) for row in rows], "train_tokens": int(total), "base_score": base,
            "score": base + shared.model(_others_of(block), uses).log_likelihood(rows) / np.log(10)})

    scored = _with_state_counts(blocks, table, states, score,
                                "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                "base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
