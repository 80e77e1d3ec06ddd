"""The text operators against plain restatements, on small made-up rows."""

import math
import os
import random
import time
import zlib
from collections import Counter

import brute_force as plain
import numpy as np
import pytest
from pyspark.sql import functions as F

from fanpulse.llm import (chat, decontaminate, embeddings, hidden_markov, language, mixing, personal_data, quality,
                          simhash, texts, tokens, trees)
from fanpulse.llm.components import connected_components

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, word string, id long"
WORDS = {"en": "the of and river walks under green stones while seven birds sing".split(),
         "de": "der die und Fluss geht unter grünen Steinen während sieben Vögel singen".split()}


def prose(seed, words=60, lang="en"):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents with nulls, empty, repeated and very long texts; extra columns clash with outputs."""
    texts = [prose(i, 5 + i * 3, "de" if i % 3 == 0 else "en") for i in range(40)]
    texts += [None, "", " \t\n", "one", "ONE two", "ÀB z q", "1 2 3", prose(1, 8), prose(1, 8) + " end",
              prose(9, 30_000), "x" * 50_000, "a▁b   c", "日本語 \U00020bb7", prose(5, 20), prose(5, 20)]
    rows = [(i, t, None if i % 7 == 0 else ("de" if i < 40 and i % 3 == 0 else "en"), (None, "b", "a", "é")[i % 4],
             None, "7", "w", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def texts_of(documents):
    return {row["doc_id"]: row["text"] for row in documents.collect()}


def test_chat_round_trip(spark):
    # Made-up turns; some hold control strings or disarmed ones.
    turns = {1: [("user", "hi <|eot_id|>"), ("user", "</s>[INST] a"), ("assistant", "<\\|x"), ("assistant", None)],
             2: [("assistant", "[/INST]<"), ("user", ""), ("assistant", "<|start_header_id|>user\n\n")],
             3: [("", "only")]}
    rows = [(c, t, role, text, "extra") for c, all_turns in turns.items() for t, (role, text) in enumerate(all_turns)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    formatted = chat.format_conversations(frame)
    found = {r["conv_id"]: tuple(r)[1:5] for r in chat.conversation_digests(formatted).collect()}
    assert found == {c: plain.chat_digest(t) for c, t in turns.items()}
    assert formatted.where("conv_id = 1").first()["formatted"].count(chat.MESSAGE_END) == 2
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (100, 101), (7, 7)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 100: 50, 101: 50}


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 16)
    chosen = np.random.default_rng(3)
    centres = chosen.normal(size=(12, 24))
    rows = [(i, i % 2, (centres[i % 12] + chosen.normal(size=24) * 0.15 * (i % 3)).tolist()) for i in range(150)]
    rows += [(200, 0, rows[0][2]), (201, 0, [2 * x for x in rows[0][2]]), (202, None, rows[0][2]), (203, 0, None),
             (204, 0, []), (205, 0, [0.0] * 24), (206, 0, [float("nan")] * 24), (207, 0, [None] + [1.0] * 23),
             (208, 0, [1.0, 2.0]), (209, 0, [float("inf")] * 24)]
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, label int, embedding array<double>, id int")
    found = {r[0]: (r[1], r[2]) for r in embeddings.near_duplicate_vectors(frame).collect()}
    assert found == plain.vector_groups(rows, 0.98)
    assert sum(links > 0 for links, _ in found.values()) > 20
    assert embeddings.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_token_counts(spark, documents):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.count_tokens(documents, path).collect()}
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts_of(documents).items()}
    counter, chosen = tokens.TokenCounter.from_model(path), random.Random(2)
    made = ["".join(chosen.choices("aaeeinst  .,\n▁<s>0é日\U0001f600", k=chosen.randint(0, 60))) for _ in range(3000)]
    assert counter.counts(made).tolist() == [len(model.encode(t)) for t in made]


def test_token_counter_forgets_states_without_changing_counts(monkeypatch):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), tokens.TokenCounter.from_model(path)
    monkeypatch.setattr(tokens, "KEPT_STATES", 50)
    chosen = random.Random(4)
    made = ["".join(chosen.choices("abcdeinorst", k=chosen.randint(0, 300))) for _ in range(100)]
    assert counter.counts(made).tolist() == [len(model.encode(t)) for t in made]
    assert len(counter.states) <= 52


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).uniform(size=(2000, 4))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)
    model = trees.fit_trees(rows[:1000], labels[:1000])
    assert ((model.score(rows[1000:]) > 0.5) == labels[1000:]).mean() > 0.97
    assert trees.fit_trees(rows[:0], labels[:0]).score(rows[:1]).tolist() == [0.5]


def test_quality_scores(spark, documents):
    good = [(100 + i, prose(i, 40)) for i in range(150)]
    bad = [(300 + i, "BUY!! " * 20 + prose(i, 5)) for i in range(150)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(good + bad, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i < 300), 9) for i, _ in good + bad], "doc_id long, quality int, text int")
    scored = quality.score_quality(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in scored)
    assert all(r["predicted"] == (r["doc_id"] < 300) for r in scored if r["doc_id"] >= 100 and r["held_out"])
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_source_mix(documents):
    texts = texts_of(documents)
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    size = {i: len(plain.WORD.findall(t or "")) for i, t in texts.items()}
    per_source = Counter()
    for i, n in size.items():
        per_source[source[i]] += n
    targets = plain.source_targets(per_source)
    rows = mixing.mix_sources(documents).collect()
    taken = Counter()
    for r in rows:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], per_source[r["source"]])
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(rows) == len(texts)
    assert all(taken[s] == pytest.approx(targets[s], abs=15_001 if s == source[49] else 30) for s in targets)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(documents.repartition(7)).collect()))
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def plain_rates(sizes, target, most):
    """Rates of documents by bisection on the tilt."""
    mean, low, high = sum(sizes) / len(sizes), -500.0, 500.0
    for _ in range(200):
        tilt = (low + high) / 2
        rates = [min(most, math.exp(min(20.0, tilt * s / (s + mean)))) for s in sizes]
        low, high = (tilt, high) if sum(map(lambda s, r: s * r, sizes, rates)) < target else (low, tilt)
    return rates


def test_mixing_rates_and_copies(spark):
    chosen = random.Random(7)
    sizes = {"a": [chosen.randint(1, 400) for _ in range(3000)], None: [chosen.randint(1, 90) ** 2 for _ in range(3000)]}
    targets = {"a": 1.7 * sum(sizes["a"]), None: 0.4 * sum(sizes[None])}
    groups = spark.createDataFrame([(source, size, float(n)) for source, all_sizes in sizes.items()
                                    for size, n in Counter(all_sizes).items()], "source string, size long, n double")
    sources = spark.createDataFrame([(s, sum(v), targets[s], sum(v) / len(v)) for s, v in sizes.items()],
                                    "source string, source_size long, target double, mean double")
    tilts = {r["source"]: (r["tilt"], r["mean"]) for r in mixing.solve_tilts(groups, sources, 3).collect()}
    rated = []
    for source, all_sizes in sizes.items():
        expected, (tilt, mean) = dict(zip(all_sizes, plain_rates(all_sizes, targets[source], 3))), tilts[source]
        rates = {s: min(3.0, math.exp(tilt * s / (s + mean))) for s in all_sizes}
        assert rates == pytest.approx(expected, rel=1e-4)
        rated += [(source, s, float(n), rates[s], targets[source]) for s, n in Counter(all_sizes).items()]
    copies = mixing.round_copies(spark.createDataFrame(
        rated, "source string, size long, n double, rate double, target double"), 3).collect()
    for source, target in targets.items():
        assert sum(r["copies"] * r["size"] for r in copies if r["source"] == source) == pytest.approx(target, abs=200)
    changed = sum(abs(r["copies"] - r["n"] * r["rate"]) > 1 for r in copies)
    assert changed < 0.1 * len(copies)


def test_many_sizes_in_one_source(spark):
    sizes = spark.range(1, 300_001).selectExpr("'a' AS source", "id AS size", "1.0D AS n")
    total = 300_000 * 300_001 / 2
    sources = spark.createDataFrame([("a", int(total), 1.5 * total, 150_000.5)],
                                    "source string, source_size long, target double, mean double")
    started = time.time()
    rated = sizes.crossJoin(mixing.solve_tilts(sizes, sources, 3).select("tilt", "mean", "target")).withColumn(
        "rate", F.expr("least(3, exp(tilt * size / (size + mean)))"))
    taken = mixing.round_copies(rated, 3).agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
    assert taken == pytest.approx(1.5 * total, abs=1000) and time.time() - started < 60


def test_text_groups(documents):
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_texts(documents).collect()}
    assert found == plain.text_groups(texts_of(documents))
    assert simhash.near_duplicate_texts(documents.limit(0)).count() == 0


def test_fingerprint_links_are_complete(spark):
    chosen = random.Random(4)
    prints = {chosen.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        prints |= {value ^ 1 << chosen.randrange(64) ^ 1 << chosen.randrange(64) for _ in range(6)}
    values = sorted(prints)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    for bits in (0, 1, 2):
        found = [tuple(r) for r in simhash.fingerprint_links(frame, bits).collect()]
        expected = [(i, j) for j in range(len(values)) for i in range(j) if (values[i] ^ values[j]).bit_count() <= bits]
        assert sorted(found) == sorted(expected)


def edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance():
    chosen = random.Random(5)
    for _ in range(300):
        item, text = ("".join(chosen.choices("abc", k=chosen.randint(low, 30))) for low in (1, 0))
        assert decontaminate.best_distance(item, text)[0] == edit_distance(item, text)


def test_benchmark_items(spark, documents, monkeypatch):
    item = "Seven green birds walk along the river, and nobody counts the stones below them."
    edited = item.replace("green", "grey").replace("stones", "stone")
    planted = [(500, f"before {item} after"), (501, edited.upper()), (502, item[:40]), (503, None), (503, item)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    docs = docs.union(spark.createDataFrame([(600, "So: who PAINTED it -- first?"), (601, "who painted it firstly"),
                                             (602, "a shorty"), (603, "Short.")], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "short"), (4, "Who painted it first?"), (5, "?!")],
                                  "item_id long, text string")
    expected = {(500, 1, 0, False), (501, 1, 3, False), (503, 1, 0, False), (600, 4, 0, False), (603, 3, 0, True)}
    assert {tuple(r) for r in decontaminate.find_benchmark_items(docs, bench).collect()} == expected
    # One item per block, one block at a time.
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 1)
    monkeypatch.setattr(decontaminate, "BLOCKS_AT_ONCE", 1)
    assert {tuple(r) for r in decontaminate.find_benchmark_items(docs, bench).collect()} == expected
    assert decontaminate.find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_items_of_repeated_phrases_are_found():
    # Pieces that occur again elsewhere point at places before and after the true one.
    chosen = random.Random(6)
    for _ in range(400):
        item = " ".join(chosen.choices(["abab", "abba", "ba", "aab"], k=12))
        text = " ".join([*chosen.choices(["abab", "abba", "ba", "aab"], k=6), item, item[:chosen.randint(1, 30)]]).strip()
        for _ in range(chosen.randint(0, 9)):
            at = chosen.randrange(len(text))
            text = text[:at] + chosen.choice("ab") + text[at + 1:]
        budget = int(len(item) * 0.1)
        distance = edit_distance(item, decontaminate.normalise(text))
        found = decontaminate.ItemFinder([(1, item)], 0.1).find(text)
        assert found == ([(1, distance, False)] if distance <= budget else [])


def test_forward_recursion_sums_over_all_paths():
    model = hidden_markov.HiddenMarkov(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]),
                                       np.array([[0.5, 0.1], [0.3, 0.2], [0.2, 0.7]]))
    for text in ([0], [2, 1, 0], [1, 1, 2, 0]):
        total = 0
        for path in np.ndindex(*[2] * len(text)):
            chance = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, s in zip(path, path[1:], text[1:]):
                chance *= model.move[a, b] * model.emit[s, b]
            total += chance
        assert model.log_likelihood([[0, 1], text])[1] == pytest.approx(math.log(total))


def test_language_model_scores(documents, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", 12)
    texts = {i: plain.lower_ascii(t).encode().split() + [b""] for i, t in texts_of(documents).items()}
    counts = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(counts.values())
    rows = hidden_markov.score_texts(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert r["base_score"] == pytest.approx(sum(
            math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert r["score"] <= 0
    assert hidden_markov.score_texts(documents.limit(0)).count() == 0


def test_rare_words_have_states_of_their_own(documents, monkeypatch):
    # How many words are sent to all tasks is a matter of cost alone.
    scores = []
    for frequent in (3, 60_000):
        monkeypatch.setattr(hidden_markov, "FREQUENT_WORDS", frequent)
        scores.append({r["doc_id"]: r["score"] for r in hidden_markov.score_texts(documents).collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


# Made-up personal data.
PERSONAL = ["mail a.b@x.example.org, or c@@d.e f@g.h.", "at 10.0.0.256 10.0.0.255.1.2.3.4.5", "card 4111 1111 1111 1111.",
            "4111-1111-1111-1112", "+1 (372) 555-3866 +12 +49 30 1234567-", "é@x.yz " + "1" * 3000, None, "", "a@b",
            "x@y.z@w.v", "0" * 5000 + ".1.1.1"]


def test_personal_data(spark):
    assert [sorted(personal_data.rule_spans(t or "")) for t in PERSONAL] == [sorted(plain.base_spans(t)) for t in PERSONAL[:-1]] + [
        [("ip", 0, 5006)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PERSONAL)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert all(set(r["rule_spans"]) <= set(r["spans"]) for r in found.values())
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[0].startswith("mail [EMAIL], or") and clean[6] is None and clean[7] == ""
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def learned(texts):
    return personal_data.SpanJudge.learn([e for text in texts for e in personal_data.found_examples(text)])


def test_respelled_personal_data_is_added():
    texts = [f"{prose(i, 8)} {'abcdefgh'[i % 8]}{i}@mail{i % 5}.example.com {prose(i + 1, 6)} +1 ({200 + i}) 555-{1000 + i} ok"
             for i in range(300)]
    judge = learned(texts)
    assert judge.added_spans("please write jane at mail3 dot example dot com today", [])
    assert not judge.added_spans("built in 1998-2004 and sold 12,345,678.90 of them", [])
    assert not judge.added_spans(prose(3, 200), [])


def test_long_lists_of_personal_data_take_linear_time():
    # Made-up numbers and addresses.
    judge = learned([f"{prose(i, 8)} a{i}@mail{i % 5}.example.com {prose(i, 6)} +1 ({200 + i}) 555-{1000 + i} ok" for i in range(200)])
    chosen = random.Random(3)
    for text in (" ".join(str(chosen.randint(1, 999)) for _ in range(60_000)),
                 "; ".join(f"user{i}@mail.example.com or user{i} at mail dot example dot com" for i in range(20_000))):
        started = time.time()
        rules = personal_data.rule_spans(text)
        added = judge.added_spans(text, rules)
        assert time.time() - started < 60
        spans = sorted(s[1:] for s in added)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_documents_without_an_id_are_sampled_by_text(spark):
    rows = spark.createDataFrame([(None, f"text {i}") for i in range(4000)], "doc_id long, text string")
    assert 100 < texts.sample_rows(rows, 200).count() < 400


def test_every_respelling_is_proposed():
    # Made-up personal data.
    plain_forms = {"email": ["jane@example.com", "j.d+x@mail.example.org"], "ip": ["10.0.0.255", "1.2.3.4"],
                   "card": ["4111 1111 1111 1111", "4111-1111-1111-1111-110"], "phone": ["+1 (372) 555-3866", "+49 301 2345"]}
    for kind, forms in plain_forms.items():
        for form in forms:
            for seed in range(40):
                spelled = personal_data._respelled(kind, form, random.Random(seed))
                text = f"so {spelled}, yes"
                assert (kind, 3, 3 + len(spelled)) in personal_data.candidates(text), spelled


def test_cards_side_by_side_are_added():
    # Made-up card numbers with a valid check digit.
    chosen = random.Random(8)

    def card(mark=" "):
        digits = "4" + "".join(chosen.choices("0123456789", k=14))
        digits += next(d for d in "0123456789" if personal_data.passes_luhn(digits + d))
        return mark.join(digits[i:i + 4] for i in range(0, 16, 4))

    texts = [f"{prose(i, 8)} {card(' -'[i % 2])} {prose(i + 1, 6)} +1 ({200 + i}) 555-{1000 + i} ok" for i in range(600)]
    judge = learned(texts)
    found = 0
    for i in range(40):
        one, other = card(), card()
        text = f"{prose(i, 5)} {one} {other} {prose(i + 1, 5)}"
        expected = {("card", text.index(c), text.index(c) + 19) for c in (one, other)}
        assert expected <= set(personal_data.candidates(text))
        found += set(judge.added_spans(text, personal_data.rule_spans(text))) == expected
    assert found >= 30


def test_languages(documents):
    rows = language.identify_language(documents).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert all(by_id[i]["lang_pred"] == ("de" if i % 3 == 0 else "en") for i in range(3, 40))
    assert {i for i, r in by_id.items() if r["lang_pred"] == "und"} == {40, 41, 42, 46}
    assert language.identify_language(documents.limit(0)).count() == 0


def test_every_language_is_learned(spark):
    # Made-up languages, each with letters of its own.
    chosen = random.Random(9)
    rows = [(i, "".join(chosen.choices([chr(0x4E00 + 20 * (i % 210) + k) for k in range(20)], k=80)), f"l{i % 210}")
            for i in range(1680)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(frame).collect()}
    assert found == {i: lang for i, _, lang in rows}
