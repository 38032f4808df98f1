"""Corpus operators against plain versions, round trips and held-out accuracy, on small rows with odd ones among them.

All texts, names, numbers and credentials here are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closingbook.llm import language, line_rules, mixing, packed, packing, perplexity, personal, pieces, queries, secret_scan, topk

ODD = [None, "", " \n\t", "é漢🙂", "x" * 50_000, "word " * 20_000, "a\n" * 5_000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, kept string"


def corpus(spark, extra=()):
    draw = random.Random(1)
    stems = {"en": ["th", "ing", "er", "and", "wh"], "fr": ["eau", "oi", "ée", "que", "le"]}
    rows = []
    for i in range(160):
        lang = "en" if i % 2 else "fr"
        lines = [" ".join("".join(draw.choices(stems[lang], k=draw.choice([1, 2, 3]))) for _ in range(12)) + "." for _ in range(5)]
        if i % 4 == 3 or i % 8 == 0:
            lines = ["$$$ " + " | ".join(w.upper() + "!!" for w in line.split()) for line in lines]
        rows.append((i, "\n".join(lines), lang, f"s{i % 3}"))
    rows += [(1000 + i, t, None, None) for i, t in enumerate([*ODD, *extra])]
    rows += [rows[1], rows[1]]
    labels = [(i, int(not (i % 4 == 3 or i % 8 == 0)), 0) for i in range(0, 160) if i % 5]
    return (spark.createDataFrame([(*r, len(r[1] or ""), 1, "x") for r in rows], SCHEMA),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_line_rules(spark):
    docs, labels = corpus(spark)
    got = line_rules.quality_rules(docs, line_rules.fit(docs, labels))
    found = {r.doc_id: r for r in got.collect()}
    assert got.count() == docs.count()
    assert np.mean([found[i].kept == (not (i % 4 == 3 or i % 8 == 0)) for i in range(160)]) > 0.95
    for r in docs.collect():
        text, own = r.text or "", found[r.doc_id]
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = text.split("\n")
        repeats = sum(1 for n, line in enumerate(lines[:300]) if re.search(r"[^ \t-\r]", line) and line in lines[:n])
        assert (own.n_words, own.word_chars, own.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert own.n_dup_lines == repeats or len(lines) > 300
        assert own.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    empty = spark.createDataFrame([], SCHEMA)
    assert line_rules.quality_rules(empty, line_rules.fit(empty, labels)).count() == 0


def test_language_of_held_out_and_mixed_text(spark):
    docs, _ = corpus(spark)
    model = language.fit(docs.filter("doc_id % 3 <> 1"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "fr") for i in range(1, 160, 3))
    assert [got[1000 + i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got.values())
    mixed = "thing whand ering thwh ander. eauoi queée leoi eauque leque."
    runs = language.identify(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).first().runs
    assert [r.lang for r in runs] == ["en", "fr"] and mixed[runs[1].start:].startswith("eauoi")
    nothing = language.fit(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_packing_is_lossless(spark):
    from sentencepiece import SentencePieceProcessor
    docs, _ = corpus(spark)
    encode = SentencePieceProcessor(model_file=pieces.default_model()).encode
    parts: dict = {}
    for r in packing.pack(docs, length=256).collect():
        ids, places = np.frombuffer(r.input_ids, np.uint16), np.frombuffer(r.position_ids, np.uint16)
        assert len(ids) == len(places) == 256
        for doc, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert (places[a:b] == np.arange(b - a)).all()
            parts.setdefault(doc, []).append((at, ids[a:b].tolist()))
    for r in docs.filter("doc_id <> 1").collect():
        assert sum((p for _, p in sorted(parts[r.doc_id])), []) == [*encode(r.text or ""), 2]
    assert len(parts[1]) == 3 * len({at for at, _ in parts[1]})


def test_best_fit_matches_a_plain_search():
    draw = np.random.default_rng(2)
    sizes = draw.integers(1, 65, 300)
    free, rows = [], []
    for i in np.argsort(-sizes, kind="stable"):
        fits = [f for f in free if f >= sizes[i]]
        rows.append(min(fits, default=64))
        if fits:
            free.remove(min(fits))
        free.append(rows[-1] - sizes[i])
    packed = packing.best_fit(sizes, 64)
    assert sorted(64 - sum(sizes[i] for i in r) for r in packed) == sorted(free)
    assert sorted(i for r in packed for i in r) == list(range(300))


def test_pieces_equal_the_library_and_decode_back(spark):
    from sentencepiece import SentencePieceProcessor
    docs, _ = corpus(spark, ["  two  spaces ", "tab\tand\nline", "don't 12,5 % naïve", "longwordé" * 3000])
    encode = SentencePieceProcessor(model_file=pieces.default_model()).encode
    got = pieces.encode(docs).cache()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert got.count() == docs.count()
    assert all(r.piece_ids == encode(texts[r.doc_id]) for r in got.collect())
    assert all(r.text == texts[r.doc_id] for r in pieces.decode(got).collect())


def test_documents_come_back_from_their_pieces(spark, tmp_path):
    docs, _ = corpus(spark, ["  two  spaces ", "a\u2581b"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = queries.piece_ids(spark, str(tmp_path)).collect()
    assert len(got) == docs.count()
    for r in got:
        text = texts[r.doc_id].replace("\u2581", " ")
        assert r.decoded_sha256 == sha256(text.encode()).hexdigest() and r.restored == (text == texts[r.doc_id])


def kneser_ney(texts: list[list[int]], size: int):
    """The plain formula: the chance of token ``b`` after ``a``, from all token pairs of ``texts``."""
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    before = Counter(b for _, b in pairs)

    def discounts(counts):
        few = Counter(counts)
        ratio = few[1] / (few[1] + 2 * few[2]) if few[1] and few[2] else 0.5
        return [min(max(i - (i + 1) * ratio * few[i + 1] / few[i], 0.1), i - 0.1) if few[i] else 0.5 for i in (1, 2, 3)]

    high, low = discounts(pairs.values()), discounts(before.values())
    rest = sum(low[min(n, 3) - 1] for n in before.values()) / sum(before.values()) / size

    def chance(a: int, b: int) -> float:
        single = rest + ((before[b] - low[min(before[b], 3) - 1]) / sum(before.values()) if before[b] else 0)
        own = {second: n for (first, second), n in pairs.items() if first == a}
        if not own:
            return single
        spare = sum(high[min(n, 3) - 1] for n in own.values())
        return ((own[b] - high[min(own[b], 3) - 1] if b in own else 0) + spare * single) / sum(own.values())

    return chance


def test_perplexity_equals_the_plain_formula(spark, monkeypatch):
    encoding = perplexity.vocabulary(perplexity.default_vocabulary())
    edge = encoding.n_vocab
    texts = ["the cat sat on the mat", "the cat ate the rat. the end", "a mat, a cat, a hat", "the cat sat", "a漢字 b", "the cat sat on the mat"]
    other = ["the rat sat on a hat", "zebra 漢", "the cat sat on the mat", None, ""]
    coded = [[edge, *encoding.encode_ordinary(t), edge] if t else [] for t in texts + other]
    chance = kneser_ney(coded[:len(texts)], edge + 1)
    after_the = encoding.encode_ordinary("the")[0]
    assert abs(sum(chance(after_the, b) for b in range(edge + 1)) - 1) < 1e-6
    docs = spark.createDataFrame(list(enumerate(texts + other)), "n long, text string")
    rows = perplexity.token_pairs(docs, perplexity.default_vocabulary()).select("*", "kept.n").drop("n").withColumn("n", F.lit(1)).cache()
    for keys in (16_000_000, 10):
        monkeypatch.setattr(packed, "TABLE_KEYS", keys)
        found = perplexity.score(rows.filter("pairs is not null"), rows.filter(F.col("kept.n") < len(texts)), edge + 1)
        got = {r.n: r.log_p for r in found.join(rows.select("row", "kept.n"), "row").collect()}
        assert set(got) == {i for i, t in enumerate(coded) if t}
        for i, log_p in got.items():
            assert abs(log_p - sum(np.log(chance(a, b)) for a, b in zip(coded[i], coded[i][1:]))) < 1e-6


def test_trusted_style(spark):
    docs, labels = corpus(spark)
    docs = docs.unionByName(docs.filter("doc_id in (3, 5)").withColumn("doc_id", F.lit(None).cast("long")))
    judged = perplexity.classify(docs, labels)
    assert judged.columns == ["doc_id", "lang", "source", "n_chars", "score", "perplexity", "threshold", "kept"]
    got = {r.doc_id: r for r in judged.collect()}
    assert judged.count() == docs.count()
    assert np.mean([got[i].kept == (not (i % 4 == 3 or i % 8 == 0)) for i in range(160)]) > 0.95
    assert got[1000].perplexity is None and not got[1000].kept
    assert sorted(r.kept for r in judged.filter("doc_id is null").collect()) == [False, True]
    assert perplexity.classify(docs.limit(0), labels.limit(0)).count() == 0
    assert perplexity.classify(docs, labels.limit(0)).filter("kept").count() == docs.filter("length(text) > 0").count()


def test_shuffled_words_read_worse(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices(["ba", "do", "漢字", "мир", "lu"], k=3)) for _ in range(60)]
    after = {w: draw.sample(words, 2) for w in words}

    def text() -> list[str]:
        chosen = [draw.choice(words)]
        while len(chosen) < 80:
            chosen.append(draw.choice(after[chosen[-1]]))
        return chosen

    trusted = spark.createDataFrame([(1000 + i, " ".join(text())) for i in range(100)], "doc_id long, text string")
    plain = [text() for _ in range(20)]
    rows = [(i, " ".join(t)) for i, t in enumerate(plain)] + [(100 + i, " ".join(draw.sample(t, len(t)))) for i, t in enumerate(plain)]
    labels = spark.createDataFrame([(1000 + i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(trusted)
    got = {r.doc_id: r.perplexity for r in perplexity.classify(docs.withColumn("lang", F.lit("x")), labels).collect()}
    assert max(got[i] for i in range(20)) * 1.2 < min(got[100 + i] for i in range(20))


def test_top_k_matches_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 8)).round(2)
    vectors[50:60] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole, want = np.floor(vectors * 256), []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    got = topk.top_k(df, df.filter("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == want
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


def test_secret_samples_take_whole_texts(spark):
    names = [f"ordinary_name_{i}" for i in range(500)]
    text = " ".join(["0123456789abcdef", *names, "token = made-up-value-1"])
    got = secret_scan.labelled_samples(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert {r.token for r in got if r.secret} == {"0123456789abcdef", "made-up-value-1"}
    assert [r.token for r in got if not r.secret] == names


def test_secrets(spark):
    draw = random.Random(4)
    key = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=36))
    names = ["".join(draw.choices(["read", "count", "Value", "index", "Table", "user"], k=3)) for _ in range(600)]
    keys = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40)) for _ in range(600)]
    ratio = secret_scan.fit(spark.createDataFrame([(n, False) for n in names] + [(k, True) for k in keys], "token string, secret boolean"))
    text = f'é Token = "{"0a1b" * 5}" AKIA{"A1" * 8} readCountValueIndex {key} password: short'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "x" * 50_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.scan(docs, ratio).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1].spans] == [
        ("assign", f'Token = "{"0a1b" * 5}'), ("hex", "0a1b" * 5), ("access", f"AKIA{'A1' * 8}"), ("random", key)]
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 1, 1) and got[2].spans == []
    name = "0123456789abcdef"
    for joined in (f"/hooks/{name}/{key}", f"{name}_{key}", f"{key}/{name}", f"{key}={name}-{name}_{key}"):
        spans = secret_scan.scan_text(f"see {joined} there", ratio, 12.0)
        assert "".join(f"see {joined} there"[s:e] for s, k, e in spans if k == 3).count(key) == joined.count(key)
        assert sum(k == 2 for _, k, _ in spans) == joined.count(name)


def test_secrets_are_told_from_identifiers(spark):
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["".join(draw.choices(letters, k=draw.choice([20, 24, 32, 40]))) for _ in range(1000)]
    prose = ["The", "quick", "brown", "foxes", "jumped", "thither"] * 100
    ratio = secret_scan.fit(spark.createDataFrame([(k, True) for k in keys[:300]] + [(w, False) for w in prose], "token string, secret boolean"))
    names = ["AbstractSingletonProxyFactoryBean", "org/apache/hadoop/mapreduce/lib", "user_profile_image_url_2024", "Content-Security-Policy",
             "maximum_number_of_retries", "https//example/path/to/page"]
    assert all(secret_scan.scan_text(n, ratio, 8.0) == [] for n in names)
    unseen = ["orchard", "invoice", "shipment", "customer", "warehouse", "ledger", "balance", "currency", "discount", "voucher", "patient", "weather"]
    assert not set(unseen) & set(secret_scan.NAME_WORDS)
    found = [sum(bool(secret_scan.scan_text(t, ratio, 8.0)) for t in some) for some in (keys[300:], secret_scan.identifiers(unseen, 1000, seed=9))]
    assert found[0] > 0.98 * 700 and found[1] < 10


def test_every_letter_of_a_word_counts():
    word = "abcdefghijkl"
    plain = language.word_features([word])[0]
    for i in range(len(word)):
        assert (language.word_features([word[:i] + "z" + word[i + 1:]])[0] != plain).sum() >= 2
    features, starts, ends, lengths = language.word_features(["漢" * 30 + " ab", "", "x"])
    assert lengths.tolist() == [4, 0, 1] and starts.tolist() == [0, 12, 24, 31, 0] and ends.tolist() == [12, 24, 30, 33, 1]


def test_mixing_meets_its_targets(spark):
    docs, _ = corpus(spark)
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 50), ("b", "y", 5)], "source string, lang string, tokens long")
    want = {"source": [("a", 0.5), ("b", 0.5)], "lang": [("x", 0.3), ("y", 0.7)]}
    fitted = mixing.rake(cells, {m: spark.createDataFrame(v, f"{m} string, target double") for m, v in want.items()}, 1e-6)
    for margin, shares in want.items():
        sums = dict(fitted.groupBy(margin).agg(F.sum("weight")).collect())
        assert all(abs(sums[k] - v) < 1e-4 for k, v in shares)
    got = mixing.mix(docs, mixing.text_topic())
    assert got.count() == docs.count() and got.filter("probability < 0 or probability > 1 or tokens < 1").count() == 0
    assert mixing.mix(docs.limit(0), mixing.text_topic()).count() == 0


def test_personal_data(spark):
    text = ("é mail a_b@x.example.org_c@d.example, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111 not "
            "4111 1111 1111 1112, call +1 (555) 010-9999, iban GB82 WEST 1234 5698 7654 32.")
    docs = spark.createDataFrame([(1, text, 1), (2, None, 1), (3, "1" * 30_000, 1), (4, "a" * 50_000, 1), (5, "", 1)],
                                 "doc_id long, text string, spans int")
    got = {r.doc_id: r.spans for r in personal.find_personal_data(docs).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1]] == [
        ("email", "a_b@x.example.org"), ("email", "_c@d.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert got[1][3].score > 0.7 and all(got[i] == [] for i in (2, 3, 4, 5))
    clean = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert clean[1].startswith("é mail [EMAIL][EMAIL], host [IP] or 10.0.0.256, card [CARD] not") and clean[2] is None
    assert clean[4] == "a" * 50_000


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    after = [" BIC X", " BANK", " 12", " A1", ", or", ""]
    texts = [n + a for n in numbers for a in after] + [f"PL00 1234 {n}" for n in numbers]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"] for r in personal.find_personal_data(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [[n] for n in numbers for _ in after] + [[n] for n in numbers]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")
def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    docs, labels = corpus(spark)
    docs = docs.unionByName(spark.createDataFrame([(None, "thing and where", "en", "s1", 15, 1, "x")], SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns and after.limit(1).count() == 1
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    others = [(i, f"{word} " * 9 + "stands alone", "en", "s1", 1, 1, "x") for i, word in ((3, "alpha"), (3, "beta"), (None, "gamma"), (None, "delta"))]
    once = corpus_pipeline.keep_one_of_near_copies(spark, docs.unionByName(spark.createDataFrame(others, SCHEMA)), str(tmp_path)).cache()
    assert once.filter("doc_id = 1").count() == 1
    assert once.filter("text like '%stands alone'").count() == 4
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 20
