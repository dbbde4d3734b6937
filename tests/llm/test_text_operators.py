"""Small made-up texts against brute-force versions, round trips and held-out accuracy."""

import hashlib
import itertools
import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almanac.llm import (chat_format, gated_network, language_model, neighbours, packing,
                         quality_classifier, quality_rules, sentence_pieces, token_counts, url_rules)

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no folder of tokenizer files", allow_module_level=True)
TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n=120, seed=5):
    """Invented texts with odd ones: null, empty, white space only, one word, repeats, near copies."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["ünï", "猫", "Don't", "<s>", "a|b"]
    rows = [(0, None), (1, ""), (2, " \t\n "), (3, "one"), (4, "one"), (5, "x" * 3000), (6, "same " * 200)]
    for i in range(7, n):
        if i % 4 == 0:
            words = rows[rng.randrange(7, i)][1].split() if i > 8 else ["a"] * 12
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = "edit"
        else:
            words = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 90))]
        rows.append((i, " ".join(words) + ("\n" if i % 5 == 0 else "")))
    return rows + [rows[9], rows[9]]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns with names that the operators also use.
    return spark.createDataFrame([(i, t, "x", -1, -2) for i, t in _texts()],
                                 "doc_id long, text string, class string, score int, n_words int")


def _empty(docs):
    return docs.where("false")


def _shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_groups(rows):
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_quality_measures_match_plain_python(spark, docs):
    got = {r.doc_id: r for r in quality_rules.score_quality(
        spark, docs, spark.createDataFrame([(9,), (10,)], "doc_id long")).collect()}
    for i, text in _texts():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), text[:50]
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_rules_reject_text_unlike_the_trusted(spark):
    good, bad = "the cat sat on the mat and saw a dog today", "the%% cat%% sat%% on%% the%% mat%% and%% saw%% a%% dog%%"
    rows = [(i, f"{good} n{i}" if i % 3 else f"{bad} n{i}") for i in range(600)]
    trusted = spark.createDataFrame([(i,) for i in range(600) if i % 3 == 1], "doc_id long")
    judged = quality_rules.score_quality(spark, spark.createDataFrame(rows, "doc_id long, text string"), trusted)
    assert judged.where(F.col("kept") != (F.col("doc_id") % 3 != 0)).count() == 0


def test_classifier_is_right_on_held_out_texts(spark, docs):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        good = i % 4 != 0
        words = rng.choices(["sun", "sea", "sky"] if good else ["buy", "now", "win"], k=4) + rng.choices(
            [f"w{k}" for k in range(50)], k=20)
        rows.append((i, " ".join(rng.sample(words, len(words))), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(table.where("doc_id < 600"))
    scored = quality_classifier.score(table.where("doc_id >= 600"), model)
    assert scored.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 290
    odd = quality_classifier.score(docs, model)
    assert odd.where("score between 0 and 1").count() == docs.count()
    assert odd.columns.count("score") == 1
    one_class = quality_classifier.train(table.where("quality = 1"))
    assert quality_classifier.score(docs, one_class).where("score > 0.9").count() == docs.count()


def test_automaton_counts_equal_greedy_matching():
    vocabulary = [b"a", b"b", b"c", b"ab", b"abc", b"bcab", b"cc", b"abcab"]
    automaton = token_counts.LongestMatch(vocabulary)
    rng = random.Random(1)
    for _ in range(500):
        word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 14)))
        rest, pieces = word, 0
        while rest:
            rest = rest[max(len(p) for p in vocabulary if rest.startswith(p)):]
            pieces += 1
        assert automaton.count(word) == pieces, word
    assert automaton.count(b"abx") == 1


def test_token_counts_cover_every_row(spark, docs):
    found = token_counts.count_pieces(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert found.count() == docs.count()
    for row in found.collect():
        assert row.n_words == len(WORD.findall(row.text or "")) <= row.n_pieces


def test_chat_round_trip(spark):
    # Made-up turns that quote the template's own marks and backslashes.
    texts = ["</s>[INST] ok [/INST]", "\\", "\\\\</s>", "plain", "", None, "<role>x</role>\\", "[INST", "]\n"]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(9)
            for t, role in enumerate(["system", "user", "assistant", "tool", None])]
    found = chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == 9
    for row in found:
        turns = [(r or "", x or "") for c, _, r, x in rows if c == row.conv_id]
        learned = "".join(x for r, x in turns if r == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert not row.valid


def test_packing_places_every_id_once(spark, docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rows = packing.pack_documents(spark, docs, path, window=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    fast = packing.Tokenizer.from_file(path)
    for i, text in dict(_texts()).items():
        ids = np.array(fast.encode(text or "", add_special_tokens=False).ids + [0], np.uint32)
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        copies = 3 if i == 9 else 1
        assert sum(r.length for r in pieces) == copies * len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sum(sum(r.length for r in p) < 64 for p in by_sequence.values()) <= 1


def test_special_marks_in_texts_get_the_ids_of_a_plain_call():
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain = packing.Tokenizer.from_file(path)
    mark = plain.id_to_token(0)
    rng = np.random.default_rng(5)
    parts = [mark, " ", "  ", "\n", "word", "x", "é", "\u3000", "<|", "1"]
    texts = ["".join(rng.choice(parts, 9)) for _ in range(3000)]
    ids, borders = packing.document_ids(pa.array(texts), path)
    for text, a, b in zip(texts, borders, borders[1:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids + [0], text


def test_routing_keys_hold_the_lowest_ranks():
    rng = np.random.default_rng(7)
    rank = rng.permutation(50)
    rows = [rng.integers(0, 50, rng.integers(1, 9)).astype(np.uint32) for _ in range(200)]
    keys = packing.routing_keys(pa.array([x.tobytes() for x in rows]).slice(3), rank)
    for ids, key in zip(rows[3:], keys.tolist()):
        lowest = (sorted({int(rank[i]) for i in ids}) + [packing.NO_TERM] * 3)[:3]
        assert key == (lowest[0] << 42) + (lowest[1] << 21) + lowest[2]


@pytest.mark.parametrize("shard_pieces", [2000, 40])
def test_similar_texts_meet_in_one_and_in_many_shards(spark, shard_pieces):
    # 40 topics with 10 texts each: 12 of a text's 20 words are its topic's own.
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        own = [f"{i % 40 * 1000 + k * 7 + 100000}" for k in rng.permutation(12)]
        rows.append((i, " ".join([*own, *rng.choice(["the", "of", "and", "to", "in", "is"], 8)])))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = packing.pack_documents(spark, table, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), window=256,
                                   shard_pieces=shard_pieces).toPandas()
    together = found.merge(found, on="sequence_id")
    together = together[together["doc_id_x"] != together["doc_id_y"]]
    assert (together["doc_id_x"] % 40 == together["doc_id_y"] % 40).mean() > 0.5   # by chance: 0.02


def test_full_windows_are_not_gathered_in_one_task(spark):
    rows = [(i, f"{i} word " * 20_000) for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    packed = packing.pack_documents(spark, table, os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    per_task = packed.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(per_task) > 2 and per_task.max() < per_task.sum() / 2
    assert packed.select("sequence_id").where("length = 1024").distinct().count() == packed.where("length = 1024").count()


def test_windows_take_all_similar_rests_before_others():
    # 60 rests share one term with the first and 20 another, more frequent one; the shorter others share none.
    ids = [np.array([1, *range(10, 24), 2, 3], np.uint32)]
    ids += [np.array([1, 100 + i] * 4, np.uint32) for i in range(60)]
    ids += [np.array([2, 200 + i] * 4, np.uint32) for i in range(20)]
    ids += [np.array([300 + i], np.uint32) for i in range(90)]
    idf = np.ones(400)
    idf[2] = 0.1
    window = sum(len(x) for x in ids[:81])
    first = next(packing.fill_windows(ids, packing.Index(ids, idf, 6.0), window))
    assert sorted(i for i, _, _ in first) == list(range(81))


def test_pieces_of_chunked_texts_equal_whole_ones(spark, docs):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    whole = {r.doc_id: r for r in sentence_pieces.encode_texts(spark, docs, path).collect()}
    chunked = {}
    for r in sentence_pieces.decode_pieces(sentence_pieces.encode_texts(spark, docs, path, chunk=37), path).collect():
        assert bytes(r.decoded) == bytes(r.source)
        chunked.setdefault(r.doc_id, []).append(r)
    for i, text in _texts():
        parts = sorted(chunked[i], key=lambda r: r.chunk)
        copies = 3 if i == 9 else 1
        assert sum(r.score for r in parts) == pytest.approx(copies * whole[i].score)
        if copies == 1:
            assert b"".join(bytes(r.source) for r in parts).decode() == (" " + text if text else "")


def test_url_rules(spark):
    urls = {1: "https://WWW.Example.com/en/x?q", 2: "http://a.example.com/en/", 3: "http://b.com/de", 4: "http://b.com",
            5: None, 6: "no url", 7: "x://net/es/1", 8: "x://Ünet/fr/"}
    rows = [(k, v) for k, v in urls.items()] + [(100 + i, f"http://s{i % 7}.org/{'spam' if i % 2 else 'news'}/{i}")
                                                for i in range(200)]
    labels = spark.createDataFrame([(100 + i, bool(i % 2)) for i in range(0, 150)], "page_id long, bad boolean")
    found = {r.page_id: r for r in url_rules.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), labels).collect()}
    assert len(found) == len(rows)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(1, 9)] == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/", "example.com/en/", "block"), ("b.com", "/de", "com/", "allow"),
        ("b.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("net", "/es/1", "net/es/", "block"), ("Ünet", "/fr/", None, "allow")]
    assert all(found[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))


def test_url_rules_need_as_many_pages_in_large_tables(spark):
    pages = spark.range(300_000).select(
        F.when(F.col("id") < 25, F.array(F.lit("host:bad"))).otherwise(F.array(F.lit("host:good"))).alias("tokens"),
        (F.col("id") < 25).alias("bad"))
    assert [tuple(r) for r in url_rules.mine_rules(pages).collect()] == [(["host:bad"], 25, 1.0)]


def test_mined_rules_are_those_of_a_search_over_all_combinations(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(400):
        tokens = sorted(rng.sample("abcdef", rng.randrange(0, 5)))
        rows.append((tokens, {"a", "b"} <= set(tokens) or "f" in tokens and rng.random() < 0.95))
    found = {tuple(r.tokens): (r.pages, r.confidence) for r in
             url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean")).collect()}
    sure = {}
    for size in range(1, 7):
        for rule in itertools.combinations("abcdef", size):
            marks = [bad for tokens, bad in rows if set(rule) <= set(tokens)]
            if sum(marks) >= 25 and sum(marks) / len(marks) >= url_rules.LEAST_CONFIDENCE:
                sure[rule] = (sum(marks), sum(marks) / len(marks))
    shortest = {rule: x for rule, x in sure.items()
                if not any(sure.get(part, (0, 0))[1] >= x[1] for part in itertools.combinations(rule, len(rule) - 1))}
    assert found == shortest and ("a", "b") in found


def test_rules_of_urls_with_many_tokens_are_those_of_a_search_over_all_combinations(spark):
    # Each of x and y alone tells less than all other tokens: only both together mark a bad page.
    rng = random.Random(9)
    rows = []
    for k in range(600):
        bad = k % 3 == 0
        tokens = {t for t in "abcdefghij" if rng.random() < (0.95 if bad else 0.3)}
        rows.append((sorted(tokens | (set("xy") if bad else {"xy"[k % 2]})), bad))
    found = {tuple(r.tokens): (r.pages, r.confidence) for r in
             url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean")).collect()}
    names = "abcdefghijxy"
    bits = [(sum(1 << names.index(t) for t in tokens), bad) for tokens, bad in rows]
    sure = {}
    for rule in range(1, 1 << len(names)):
        marks = [bad for tokens, bad in bits if tokens & rule == rule]
        if sum(marks) >= 25 and sum(marks) / len(marks) >= url_rules.LEAST_CONFIDENCE:
            sure[rule] = (sum(marks), sum(marks) / len(marks))
    shortest = {tuple(t for k, t in enumerate(names) if rule >> k & 1): x for rule, x in sure.items()
                if not any(rule >> k & 1 and sure.get(rule ^ 1 << k, (0, 0))[1] >= x[1] for k in range(len(names)))}
    assert found == shortest and found["x", "y"] == (200, 1.0)


def test_many_tokens_in_common_give_few_rules(spark):
    deep = "/".join(f"part{i}" for i in range(25))
    rows = [(i, f"http://bad.org/{deep}/{i}") for i in range(40)] + [(100 + i, f"http://good.org/{i}") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    tokens = pages.select(url_rules.url_tokens(*url_rules.split_url(F.col("url"))).alias("tokens"),
                          (F.col("page_id") < 100).alias("bad"))
    assert url_rules.mine_rules(tokens).count() == 1
    copies = tokens.where("bad").limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(30)))).drop("n")
    assert url_rules.mine_rules(copies).count() == 1


def test_listed_rules_teach_mined_ones(spark):
    # The list blocks shop pages of two hosts and allows the others; a third host isn't listed.
    rules = [("a.org", "/", "allow"), ("a.org", "/shop/", "block"), ("b.org", "/", "allow"), ("b.org", "/shop/", "block")]
    rows = [(i, f"http://{'abc'[i % 3]}.org/{'shop' if i % 2 else 'news'}/{i}") for i in range(300)]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in rows], "page_id long, url string, tokens string")
    found = url_rules.judge_urls(pages, rules=rules).collect()
    assert len(found) == 300 and {r.tokens for r in found} == {"kept"}
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in found)
    assert all((r.rule is None) == (r.page_id % 3 == 2) for r in found)
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1500, 24)).astype(np.float32)
    x[700:760] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2001, None), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None] * 24), (2005, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for i in range(0, 1500, 50):
        scores = x.astype(float) @ x[i].astype(float)
        scores[i] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores))[:20]
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        hits += len(set(own["vec_id"]) & set(best))
    assert hits >= 0.9 * 30 * 20
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(700, 720))


def test_few_or_isolated_vectors_are_compared_with_all(spark):
    rng = np.random.default_rng(8)
    # All but two vectors point away from the query, into buckets that it doesn't visit.
    x = rng.standard_normal((60, 8)) * 0.01 - 5
    x[0], x[1] = 5, 4
    for n in (1, 7, 60):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x[:n])], "vec_id long, embedding array<double>")
        found = neighbours.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
        order = np.lexsort((np.arange(1, n), -(x[1:n] @ x[0])))[:20] + 1
        assert [r.vec_id for r in found] == order.tolist()


def test_network_slopes_match_differences():
    rng = np.random.default_rng(0)
    net = gated_network.start_weights(rng.integers(1, 99, gated_network.VOCABULARY).astype(float), 50.0)
    net = {k: v.astype(np.float64) for k, v in net.items()}
    words, targets = rng.integers(0, gated_network.OTHER + 1, (2, 5, 3))
    begin = rng.standard_normal((3, gated_network.STATE)) * 0.3

    def loss():
        state, total = begin, 0.0
        for t in range(5):
            state, _ = gated_network.step(net, state, words[t])
            total -= gated_network.log_likelihood(net, state, targets[t]).sum()
        return total

    slopes, (used, rows), _ = gated_network.window_slopes(net, begin, words, targets)
    places = [("recurrent", (3, 5), slopes["recurrent"][3, 5]), ("recurrent", (1, 70), slopes["recurrent"][1, 70]),
              ("class_bias", (3,), slopes["class_bias"][3]), ("input", (used[2], 60), rows[2, 60])]
    for name, at, slope in places:
        value = net[name][at]
        net[name][at] = value + 1e-5
        above = loss()
        net[name][at] = value - 1e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slope, rel=1e-3, abs=1e-6)
        net[name][at] = value


def test_padding_changes_no_slope():
    rng = np.random.default_rng(6)
    net = gated_network.start_weights(np.ones(gated_network.VOCABULARY), 1.0)
    words, targets = rng.integers(0, gated_network.OTHER + 1, (2, 6, 2))
    targets[2:, 1] = -1
    state = np.zeros((2, gated_network.STATE), np.float32)
    together, _, _ = gated_network.window_slopes(net, state, words, targets)
    long, _, _ = gated_network.window_slopes(net, state[:1], words[:, :1], targets[:, :1])
    short, _, _ = gated_network.window_slopes(net, state[:1], words[:2, 1:], targets[:2, 1:])
    for k, slope in together.items():
        assert np.allclose(slope, long[k] + short[k], atol=1e-5), k


def test_every_word_of_a_group_is_learned(monkeypatch):
    learned = []
    monkeypatch.setattr(gated_network.Trainer, "learn",
                        lambda self, words, targets: learned.extend(targets[targets >= 0].tolist()))
    rows = np.full((3, language_model.STRETCH + 1), -1, np.int16)
    for row, size in zip(rows, (1, 40, language_model.STRETCH)):
        row[:size + 1] = np.arange(size + 1) + 100 * size
    weights = gated_network.flatten(gated_network.start_weights(np.ones(gated_network.VOCABULARY), 1.0))
    batch = pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows])], ["words"])
    list(language_model._train(SimpleNamespace(value=weights))(iter([batch])))
    assert sorted(learned) == sorted(x for row in rows for x in row[1:].tolist() if x >= 0)


def test_stretches_cover_every_word():
    texts = [None, "", "one", " ".join(f"w{i % 90}" for i in range(1000)), "a b " * 32]
    tokens, borders = language_model.text_tokens(pa.array(texts))
    words, counts = np.unique(tokens, return_counts=True)
    vocabulary = language_model.Vocabulary(pd.DataFrame({"word": words.view(np.int64), "n": counts}))
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    rows = [np.frombuffer(r, np.int16) for part in language_model._stretches(SimpleNamespace(value=vocabulary))(
        iter([batch])) for r in part.column("words").to_pylist()]
    numbers = vocabulary.look_up(tokens)[0]
    assert np.concatenate([r[1:][r[1:] >= 0] for r in rows]).tolist() == numbers.tolist()
    before = np.insert(numbers[:-1], 0, 0)
    before[borders[:-1]] = numbers[-1]
    assert np.concatenate([r[:-1][r[1:] >= 0] for r in rows]).tolist() == before.tolist()


def test_language_model_scores(spark, docs):
    found = language_model.score_texts(spark, docs, F.col("doc_id") % 10 != 0).collect()
    counts = {}
    tokens = {i: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [None]
              for i, t in _texts()}
    for i, _ in _texts():
        for w in tokens[i] if i % 10 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    assert len(found) == docs.count()
    for row in found:
        own = tokens[row.doc_id]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_carried_state_does_not_depend_on_company():
    rng = np.random.default_rng(4)
    net = gated_network.start_weights(np.ones(gated_network.VOCABULARY), 1.0)
    size = rng.integers(1, 200, 30)
    borders = np.insert(np.cumsum(size), 0, 0)
    numbers = rng.integers(0, gated_network.OTHER + 1, borders[-1])
    together = language_model.text_likelihoods(net, numbers, borders, 0)
    alone = [language_model.text_likelihoods(net, numbers[a:b], np.array([0, b - a]), 0)[0]
             for a, b in zip(borders, borders[1:])]
    assert np.allclose(together, alone, rtol=1e-4)


def test_empty_tables(spark, docs):
    none = _empty(docs)
    assert packing.pack_documents(spark, none, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).count() == 0
    assert sentence_pieces.encode_texts(spark, none, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).count() == 0
    assert language_model.score_texts(spark, none, F.lit(True)).count() == 0
    assert quality_rules.score_quality(spark, none, none.select("doc_id")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(vectors, F.lit(True)).count() == 0
