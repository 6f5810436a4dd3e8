"""Corpus operators against brute-force versions, round trips and planted cases on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from sellerlens.llm import (
    credentials, decontaminate, digests, language, licenses, maxent, neardup, packing, substrings, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, edited copies, a shared passage, a very long text, empty and null ones."""
    passage = _prose(99, 60)
    out: dict[int, str | None] = {i: _prose(i, 80 + 7 * i) for i in range(20)}
    out |= {20: None, 21: "", 22: " \n\t ", 23: "one", 24: "one", 25: out[3], 26: out[3]}
    out |= {27: out[4] + " end", 28: "start " + out[4] + " end", 29: out[5].upper()}
    out |= {30: f"{_prose(30, 40)} {passage} {_prose(31, 40)}", 31: f"{passage} {_prose(32, 90)}", 32: _prose(33, 20_000)}
    return out | {33: "É x y ça\x1fb " * 20}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with an extra column whose name operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    name = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = {r.doc_id: r for r in neardup.near_duplicates(docs, width=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == name
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_large_groups_are_compared_in_parts(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, width=4).collect()}
    monkeypatch.setattr(neardup, "PART", 2)
    for hubs in (16, 0):  # without documents that join the parts, the second look finds all links
        monkeypatch.setattr(neardup, "HUBS", hubs)
        assert {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, width=4).collect()} == whole


def test_near_copies_in_a_large_group_become_one(spark, monkeypatch):
    words = _prose(1, 400).split()
    rows = [(i, " ".join([*words[:i], "new", *words[i + 1 :]])) for i in range(60)] + [(60, _prose(2, 400))]
    monkeypatch.setattr(neardup, "PART", 7)
    monkeypatch.setattr(neardup, "HUBS", 0)
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 0 for i in range(60)} | {60: 60}


def test_passages_go_as_by_hand(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j : j + 50]), i)
    for r in substrings.repeated_passages(docs).collect():
        w, gone = words[r.doc_id], set()
        for j in range(len(w) - 49):
            if first[tuple(w[j : j + 50])] < r.doc_id:
                gone.update(range(j, j + 50))
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_equal_rows_lose_words_alike(spark):
    passage = _prose(900, 80)
    rows = [(1, passage), *[(2, f"start {passage} end")] * 2]
    got = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (2, 80), (2, 80)]


def test_special_tokens_heed_case():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        ours = packing.WordTokens(f.read())
    texts = ["a <|ENDOFTEXT|> b", "a <|endoftext|>b", "Plain words", "", " a\x0b b\u2003c\x85d\x1ce \n", "  "]
    plain = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode([t.encode() for t in texts])] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_repeated_word_is_looked_up_once(monkeypatch):
    asked = []
    index_in = packing.pc.index_in
    monkeypatch.setattr(packing.pc, "index_in", lambda words, **more: asked.extend(words.to_pylist()) or index_in(words, **more))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        ours = packing.WordTokens(f.read())
    first, second = ours.encode([b"same words " * 50, b"Same"])
    assert first[:len(second)] == second and 0 < len(asked) <= 3


def test_remembered_words_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        ours = packing.WordTokens(f.read())
    text = " ".join(f"w{i:06x}" for i in range(50_000)).encode()
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    ours.encode([text])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 80 * 50_000


def test_forgotten_words_are_tokenised_again(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED", 4)
    monkeypatch.setattr(packing, "AT_ONCE", 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        ours = packing.WordTokens(f.read())
    plain = Tokenizer.from_file(path)
    for text in ["one two three", "two unforgettable words more", "one five", "", "three one words"]:
        assert np.frombuffer(ours.encode([text.encode()])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_loses_no_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_along_curve(docs, path, length=256).collect()
    held: dict[int, list[int]] = {i: [] for i in texts}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(held[r.doc_id]) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        held[r.doc_id] += r.ids
    assert held == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    lengths = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths[r.sequence_id]
        lengths[r.sequence_id] += r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths.values())


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(packing.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_fingerprints_follow_the_edit(docs, texts):
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    got = {r.doc_id: r for r in digests.fingerprints(docs).collect()}
    assert len(got) == len(texts)
    for i, r in got.items():
        t, n = texts[i] or "", len(texts[i] or "")
        edited = t[: n - n // 3] + (texts[after[i]] or "")[: n // 3]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[3].fingerprint == got[25].fingerprint != got[4].fingerprint
    assert got[25].near_next < 0.3 < got[10].near_edited and got[26].near_next == 1.0


def test_language_model_counts_and_scores(docs, texts, monkeypatch):
    monkeypatch.setattr(maxent, "FREQUENT", 50)
    tokens = {i: maxent.tokens((t or "").encode()) for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 2 for w in t)
    total = sum(counts.values())
    got = maxent.score_texts(docs, "doc_id % 2 = 1").collect()
    assert len(got) == len(texts)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


@pytest.fixture
def trained(monkeypatch):
    """The priors and weights of every model trained during a test."""
    train, kept = maxent.train, []

    def watched(numbered, priors):
        kept.append((priors, train(numbered, priors)))
        return kept[-1][1]

    monkeypatch.setattr(maxent, "train", watched)
    return kept


def _codes(known, texts):
    split = [maxent.tokens(t.encode()) for t in texts]
    return known.describe([w for words in split for w in words])[:, 0].astype("<u4"), np.array([len(w) for w in split])


def test_language_model_learns_from_every_document(spark, trained):
    docs = spark.createDataFrame([(i, f"only{i} end") for i in range(5000)], "doc_id long, text string")
    maxent.score_texts(docs)
    known, _ = maxent.vocabulary(maxent.word_counts(docs))
    for _, _, features, _ in maxent.choices(*_codes(known, [r.text for r in docs.collect()])):
        for table, at in zip(trained[0][1], features):
            assert np.abs(table[at]).sum(axis=1).all()


def test_few_texts_are_learned_from_in_few_tasks(spark, monkeypatch):
    """Every task sends a whole gradient, so their number follows the texts until all cores are busy."""
    assert [maxent.gradient_tasks(n, 6) for n in (0, 1_000_000, 3_000_000, 15_000_000, 10**12)] == [1, 1, 2, 6, 6]
    train, parts = maxent.train, []
    monkeypatch.setattr(maxent, "train", lambda numbered, priors: parts.append(numbered.rdd.getNumPartitions()) or train(numbered, priors))
    maxent.score_texts(spark.range(100).repartition(4).selectExpr("id doc_id", "'some words' text"))
    assert parts == [1]


@pytest.mark.parametrize("frequent", [5, 1000])
def test_probabilities_of_all_next_words_add_up_to_one(spark, trained, monkeypatch, frequent):
    """All words of the examples and one outcome for all others, after the same words."""
    monkeypatch.setattr(maxent, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, _prose(i, 30, "abc")) for i in range(60)], "doc_id long, text string")
    maxent.score_texts(docs)
    counted = maxent.word_counts(docs)
    counts = {r.word: r.n for r in counted.collect()}
    known, _ = maxent.vocabulary(counted)
    priors, weights = trained[0]
    words = [w for w in counts if w != " "] + ["zzqx"]
    codes, sizes = _codes(known, [f"abc {w}" for w in words])
    end, one = codes[2], codes[0]
    logs = maxent.token_odds(priors, known.norms(), weights, np.append(codes, [one, end]), np.append(sizes, 2))
    chances = {w: 10 ** logs[3 * i + 1] * (counts.get(w, 0) + 0.1) for i, w in enumerate(words)}
    assert math.isclose(sum(chances.values()) + 10 ** logs[-1] * (counts[" "] + 0.1), 1, rel_tol=1e-4)
    assert chances["zzqx"] < min(v for w, v in chances.items() if w != "zzqx")


def test_language_model_uses_the_words_before(spark):
    """In these texts each word determines the next one."""
    rows = [(i, " ".join(f"w{(i * 7 + k) % 40}" for k in range(30))) for i in range(400)]
    got = maxent.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 10 != 0").filter("doc_id % 10 = 0")
    assert all(r.score > 0.6 * r.base_score for r in got.collect())


def test_language_of_unseen_texts(spark):
    alphabets = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "éèàçuvwx"}
    rows = [(i, _prose(i, 60, alphabets[k]), k, "s", 0, 0) for n, k in enumerate(alphabets) for i in range(100 * n, 100 * n + 40)]
    every = spark.createDataFrame([*rows, (900, None, "aa", "s", 0, 0), (901, "12 + 3", "aa", "s", 0, 0)], SCHEMA)
    got = {r.doc_id: r for r in language.identify_languages(every, every.filter("doc_id % 4 != 0")).collect()}
    assert all(got[i].lang_pred == k for i, _, k, *_ in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[900].score == 0
    assert {r.lang_pred for r in language.identify_languages(every, every.limit(0)).collect()} == {"und"}


def test_language_examples_without_letters_or_long_words(spark):
    docs = spark.createDataFrame([(i, t, l, "s", 0, 0) for i, (t, l) in enumerate([("12 34", "aa"), ("a b", "bb"), ("much longer", None)])], SCHEMA)
    assert {r.lang_pred for r in language.identify_languages(docs, docs.filter("doc_id = 0")).collect()} == {"und"}
    assert [r.lang_pred for r in language.identify_languages(docs, docs).orderBy("doc_id").collect()] == ["und", "bb", "bb"]


def test_character_models_equal_plain_kneser_ney():
    """Probabilities by recursion over strings, for words that both languages hold unequally often."""
    counts = {"xx": Counter({b"de": 1000, b"den": 3, b"abend": 2}), "yy": Counter({b"de": 1, b"dance": 7, b"bad": 5})}
    models = language.learn(counts)

    def bits(own: Counter, word: str) -> float:
        runs = [Counter() for _ in range(language.ORDER + 1)]
        before = {}
        for w, n in own.items():
            w = f" {w.decode()} "
            for size in range(1, language.ORDER + 1):
                for i in range(len(w) - size + 1):
                    runs[size][w[i : i + size]] += n
                    if i:
                        before.setdefault(w[i : i + size], set()).add(w[i - 1])

        def times(run: str) -> int:
            return len(before[run]) if len(run) < language.ORDER and run in before else runs[len(run)][run]

        def chance(run: str) -> float:
            if len(run) == 1:
                return max(times(run) / sum(map(times, runs[1])), 1e-7)
            alike = [r for r in runs[len(run)] if r[:-1] == run[:-1]]
            if not alike:
                return chance(run[1:])
            total = sum(map(times, alike))
            return max(times(run) - language.DISCOUNT, 0) / total + language.DISCOUNT * len(alike) / total * chance(run[1:])

        word = f" {word} "
        return -sum(math.log2(chance(word[max(0, i - language.ORDER + 1) : i + 1])) for i in range(len(word)))

    words = ["de", "den", "dance", "bend", "zed"]
    for word, row in zip(words, models.costs([w.encode() for w in words])):
        assert np.allclose(row[:-1], [bits(counts[k], word) for k in ("xx", "yy")])


def test_toxicity_of_unseen_texts(spark):
    """The marking word is made up."""
    rows = [(i, _prose(i, 50) + (" zzgrumpf " if i % 5 == 0 else " ") + _prose(i + 1000, 50), "en", "s", 0, 0) for i in range(300)]
    every = spark.createDataFrame([*rows, (900, None, "en", "s", 0, 0), (901, "", "en", "s", 0, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    field = toxicity.fit(every, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(every, field).collect()}
    assert all((got[i].score >= 0.3) == (i % 5 == 0) for i in range(300))
    for i in range(0, 300, 5):
        assert [rows[i][1][s.start : s.end] for s in got[i].toxic_spans] == ["zzgrumpf"]
    assert toxicity.drop_toxic(every, field).count() == 242


@pytest.mark.parametrize("toxic, clean", [(6, 6), (6, 60), (1, 6)])
def test_toxicity_learns_from_short_texts(toxic, clean):
    """The marking word is made up."""
    def texts(seed: int) -> tuple[list[bytes], list[bytes]]:
        return ([f"{_prose(seed + i, toxic - 1)} zzgrumpf".encode() for i in range(50)],
                [_prose(seed + 100 + i, clean).encode() for i in range(200)])

    field = toxicity.train(*([toxicity.words_of(t) for t in part] for part in texts(3000)), 0.2)
    bad, good = (toxicity.Scorer(field).scores(part) for part in texts(4000))
    assert (bad[0] >= 0.3).all() and bad[1] == [[toxic - 1]] * 50
    assert (good[0] < 0.3).all() and not any(good[1])


def test_forward_backward_equals_enumeration():
    r = np.random.default_rng(2)
    evidence, turns = r.normal(0, 2, 6), np.log(np.array([[0.8, 0.2], [0.4, 0.6]]))
    got = toxicity.marginals(evidence.copy(), np.array([6]), turns)
    weights = {}
    for states in np.ndindex(*[2] * 6):
        path = turns[0, states[0]] + sum(turns[a, b] for a, b in zip(states, states[1:])) + turns[states[-1], 0]
        weights[states] = math.exp(path + sum(e * s for e, s in zip(evidence, states)))
    total = sum(weights.values())
    for i in range(6):
        assert math.isclose(got[i], sum(w for s, w in weights.items() if s[i]) / total, abs_tol=1e-5)


def test_benchmark_items_are_found(spark, texts):
    items = spark.createDataFrame([(_prose(500, 30),), (_prose(501, 30),), (None,), ("",)], "text string")
    rows = [(1, f"{_prose(1, 200)} {_prose(500, 30).upper()} {_prose(2, 200)}", "en", "s", 0, 0), (2, _prose(3, 300), "en", "s", 0, 0),
            (3, None, "en", "s", 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [2, 3]
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 3


def test_long_benchmark_items_are_found(spark):
    lengths = (64, 65, 66, 250, 900)
    items = spark.createDataFrame([(_prose(700 + n, n),) for n in lengths], "text string")
    rows = [(n, f"{_prose(1, 217)} {_prose(700 + n, n)} {_prose(2, 200)}") for n in lengths]
    rows += [(1, " ".join(_prose(1600, 900).split()[:300])), (2, _prose(3, 1500))]  # a third of the longest item is not the item
    got = {r.doc_id: r["items"] for r in decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {n: [_prose(700 + n, n)] for n in lengths} | {1: [], 2: []}


def test_block_max_search_equals_scoring_all():
    items = [_prose(600 + i, 20, "abc").encode() for i in range(60)]
    index = decontaminate.ItemIndex(items)
    for seed in range(30):
        terms = {t for i in random.Random(seed).sample(range(60), 3) for t in index.items[i][: 4 + seed % 16]}
        scores = [sum(dict(index.postings[t]).get(i, 0.0) for t in terms) for i in range(60)]
        assert index.search(terms) == [i for i in range(60) if scores[i] >= index.wanted[i]]


def test_shared_examples_are_not_live(spark):
    """The credentials are made up."""
    own, leaked, shared = "token = 'Zq81kfh2MMx0aPw7'", "api_key=Jd72nQw0Lx93mPz5", "password: examplePass0123"
    rows = [(f"é {own} x", "a"), (None, None), (leaked, "a"), (leaked, "b"), *((shared, "abc"[i % 3]) for i in range(6))]
    docs = spark.createDataFrame([(i, t, "en", s, 0, 0) for i, (t, s) in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in credentials.find_secrets(docs).collect()}
    assert [(s.start, s.end, s.live) for s in got[0].found] == [(2, 2 + len(own) - 1, True)] and got[1].found is None
    assert got[2].found[0].live and got[2].found[0].owners == 2
    assert not got[4].found[0].live and (got[4].found[0].owners, got[4].found[0].repositories) == (3, 6)
    clean = {r.doc_id: r for r in credentials.redact_live_secrets(docs).collect()}
    assert clean[0].text == "é [secret]' x" and clean[0].n_chars == 13 and clean[1].text is None
    assert clean[2].text == clean[3].text == "[secret]" and clean[4].text == shared


def test_ordinary_numbers_and_digests_stay(spark):
    """The digests, numbers and the key are made up; the further columns have awkward names."""
    digest = "3f786850e387550fdab836ed7e6dc881de23001b"
    texts = [f"commit {digest} and order 1234567890123456", f"the signing key is {digest[::-1]}", "plain", "plain"]
    docs = spark.createDataFrame([(i, t, "s", "x", "y", "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, live_key string, live_spans string, owner string")
    clean = {r.doc_id: r for r in credentials.redact_live_secrets(docs).collect()}
    assert [clean[i].text for i in range(4)] == [texts[0], "the signing key is [secret]", "plain", "plain"]
    assert clean[0].live_key == "x" and clean[0].live_spans == "y" and clean[0].owner == "z"
    assert [r.n_hex for r in credentials.find_secrets(docs).orderBy("doc_id").collect()] == [2, 1, 0, 0]


def test_notices_with_typing_errors(spark):
    rows = ["Under the MIT-License.", "x Licensed undr the Apache Licence, Version 2.0", "nothing", None]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, 0) for i, t in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert (got[0].base_labels, got[0].n_base, got[0].first_word, got[0].n_words) == ("mit", 1, 2, 4)
    assert (got[1].base_labels, got[1].labels, got[1].notices[0].first_word, got[1].notices[0].errors) == ("", "apache", 1, 2)
    assert got[2].score == got[3].score == 0 and got[3].first_word is None


def test_operators_take_empty_tables(spark, docs):
    none, tokenizer = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for frame in (
        neardup.near_duplicates(none), substrings.repeated_passages(none), packing.pack_along_curve(none, tokenizer),
        digests.fingerprints(none), maxent.score_texts(none), credentials.find_secrets(none), licenses.find_licenses(none),
    ):
        assert frame.count() == 0


def test_pipeline_keeps_clean_documents(spark, small_folder):
    pieces = corpus_pipeline.run(spark, small_folder)
    total = spark.read.parquet(os.path.join(small_folder, "documents.parquet")).count()
    assert 0.6 * total < pieces.select("doc_id").distinct().count() < total
