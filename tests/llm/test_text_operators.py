"""Text operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recsmith.llm import gray_index, languages, packing, pseudonyms, sentence_pieces, simhash, substrings, toxicity, urls, vector_search, winnowing
from recsmith.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, score string, _url string"
WORDS = [f"w{i}" for i in range(300)]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE = text(0, 400)
ODD = [(1, BASE), (2, BASE), (3, "in front " + text(1, 60) + " " + BASE[:900]), (3, text(2, 90)), (4, None), (5, ""), (6, " \t\n "), (None, BASE), (None, None), (7, "日本語 a b"), (8, text(3, 30_000)), (9, "x" * 100_000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "k", "s", "u") for i, t in ODD], SCHEMA).cache()


def groups_of(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (200, 201), (201, 200)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = sorted({n for link in links for n in link})
    assert {n: got.get(n, n) for n in nodes} == groups_of(links, nodes)


@pytest.mark.parametrize("spread", [3, 12, 64])
def test_gray_index_finds_all_groups(spread):
    rng = np.random.default_rng(spread)
    prints = np.zeros(600, np.uint64)
    for bit in range(spread):
        prints |= rng.integers(0, 2, 600, dtype=np.uint64) << np.uint64(64 // spread * bit)
    prints = np.unique(prints)
    near = [(int(a), int(b)) for i, a in enumerate(prints) for b in prints[i + 1 :] if int(a ^ b).bit_count() <= 4]
    a, b = gray_index.link_buckets(prints, np.zeros(len(prints), int), 4)
    nodes = prints.tolist()
    assert groups_of(near, nodes) == groups_of(list(zip(a.tolist(), b.tolist())), nodes)


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ODD)
    same = {r["doc_id"] for r in rows if r["component_id"] == 1}
    assert {1, 2, None} <= same
    empty = [r for r in rows if r["fingerprint"] == "0" * 16]
    assert len(empty) == 4 and {r["component_id"] for r in empty} == {4}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["group"] for r in rows})
    # Fingerprints are stored, so the texts themselves don't go through Python a second time.
    assert "Python" not in kept._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("bucket_rows", [10_000, 1])
def test_repeated_windows_match_brute_force(docs, monkeypatch, bucket_rows):
    monkeypatch.setattr(substrings, "BUCKET_ROWS", bucket_rows)
    first: dict[tuple, int] = {}
    rows = [(i if i is not None else substrings.NO_ID, (t or "").encode().split()) for i, t in ODD]
    for i, words in rows:
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, words in rows:
        stays = [True] * len(words)
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < i:
                stays[at : at + 50] = [False] * 50
        expected.append((i, len(words), b" ".join(w for w, s in zip(words, stays) if s).decode()))
    got = [(r["doc_id"] if r["doc_id"] is not None else substrings.NO_ID, r["n_words"], r["kept"]) for r in substrings.without_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_a_common_line_between_different_words_is_not_searched_in_one_task(spark, monkeypatch):
    search = substrings._repeated

    def bounded(rows, *args):
        assert max(Counter((r["minimiser"], r["salt"]) for r in rows).values()) < 100
        return search(rows, *args)

    monkeypatch.setattr(substrings, "BUCKET_ROWS", 20)
    monkeypatch.setattr(substrings, "_repeated", bounded)
    line = " ".join(f"licence{i}" for i in range(40))
    texts = [" ".join(f"d{i}w{j}" for j in range(30)) + f" {line} " + " ".join(f"d{i}v{j}" for j in range(30)) for i in range(400)]
    rows = spark.createDataFrame([*enumerate(texts), (400, texts[7])], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["n_removed"] for r in substrings.without_repeats(rows).collect()}
    assert got == dict.fromkeys(range(400), 0) | {400: 100}


def test_url_rules_and_learnt_verdicts(spark):
    pages = [f"https://a{i}.example.net/en/story{i}" for i in range(40)] + [f"http://b{i}.net/win/cash{i}" for i in range(40)]
    odd = ["HTTP://X.ORG/fr/a?b", "http://example.com/de", "http://net", None, "", "no scheme", "https://q.test/en/story7", "http://q.test/win/cash7", "http://q.test/win/cash7"]
    got = urls.judge_urls(spark.createDataFrame([(u, "old") for u in pages + odd], "url string, host string")).collect()
    assert len(got) == len(pages + odd)
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got}
    assert found["HTTP://X.ORG/fr/a?b"] == ("x.org", "/fr/a", "org/fr/", "allow")
    assert found["http://example.com/de"][2] is None and found["http://net"][:3] == ("net", "", None) and found[None][:3] == ("", "", None)
    assert found["https://q.test/en/story7"][3] == "allow" and found["http://q.test/win/cash7"][3] == "block"


def test_pieces_equal_the_library_and_decode_exactly(docs):
    model = sentence_pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = docs.select("text", sentence_pieces.encode(F.col("text"), model).alias("ids"))
    for row in ids.select("*", sentence_pieces.decode(F.col("ids"), model).alias("again")).collect():
        assert row["ids"] == library.encode(row["text"] or "") and row["again"] == (row["text"] or "")


def test_unigram_scores_equal_the_library():
    proto = sentence_pieces.model_format.ModelProto.FromString(sentence_pieces.read_model())
    proto.trainer_spec.model_type = sentence_pieces.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        piece.score = -5.0 - (i % 997) / 100 if piece.type == sentence_pieces.NORMAL else 0.0
    library, own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), sentence_pieces.Pieces(proto.SerializeToString())
    for word in ("hello", "internationalisation", "straßenbahn", "aaaa"):
        ids = np.frombuffer(own.encode_words(["▁" + word])["▁" + word], "<u4").tolist()
        score = lambda pieces: round(sum(proto.pieces[i].score for i in pieces), 3)
        assert score(ids) == score(library.encode(word))


def test_packed_sequences_hold_every_id_once(docs):
    source = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(source)
    rows = packing.packed_sequences(docs, source).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in ODD if i not in (None, 3)}
    for i, expected in ids.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum(r["length"] for r in pieces) == len(expected) == pieces[0]["doc_tokens"]
        for r in pieces:
            assert zlib.crc32(np.array(expected[r["start"] : r["start"] + r["length"]], "<u4").tobytes()) == r["ids_crc32"]
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048


def test_first_fit_decreasing_fills_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([5, 7, 3, 5]), 10)
    assert bins.tolist() == [1, 0, 0, 1] and offsets.tolist() == [0, 0, 7, 5]


def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 4)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (1000, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [1, None])], "vec_id long, vector array<long>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.top_products(df, F.col("vec_id") % 100 == 0).collect()}
    for query in range(0, 1000, 100):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1000), -scores)) if i != query][:10]
        assert [got[(query, r + 1)] for r in range(10)] == [(i, scores[i]) for i in best]
    assert len(got) == 100


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data; the cards have right check digits but belong to nobody.
    texts = ["a.b@mail.example, 4111 1111 1111 1111 and 1980-02-29", "4111111111111111; 192.0.2.7, +1 (705) 555-0123", "4111111111111112 1980-02-30 999.1.1.1 v1.2.3", None, ""]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"), "k").orderBy("i").collect()
    assert [r["n_replaced"] for r in rows] == [3, 3, 0, 0, 0] and [r["text"] for r in rows[2:]] == texts[2:]
    card = rows[1]["text"].split(";")[0]
    assert card in rows[0]["text"].replace(" ", "") and card != "4111111111111111"
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0


@pytest.mark.parametrize("name", ["josé", "josé.m", "jose\u0301", "jürgen-ß", "m.josé"])
def test_accented_mail_names_are_replaced_whole(spark, name):
    # Made-up addresses.
    row = pseudonyms.pseudonymise(spark.createDataFrame([(f"to {name}@mail.example now",)], "text string"), "k").first()
    assert row["n_replaced"] == 1 and re.fullmatch("to [a-p]{16}@mail.example now", row["text"])


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    moved = numbers.select(pseudonyms.permute_digits(F.col("n"), "x", "k").alias("n"))
    assert moved.distinct().count() == 1000 and moved.join(numbers, "n").count() == 1000


def test_languages_of_unseen_texts(spark):
    stems = {"aa": ["kala", "mina", "talo"], "bb": ["schrik", "bracht", "zwart"]}
    made = lambda lang, seed: " ".join(random.Random(seed).choices(stems[lang], k=20))
    model = languages.fit_languages(spark.createDataFrame([(made(g, i), g) for g in stems for i in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    unseen = spark.createDataFrame([(made("aa", 99), "aa"), (made("bb", 99), "bb"), (None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string")
    for row in unseen.select("lang", languages.identify(F.col("text"), model).alias("p")).collect():
        assert row["p"]["lang_pred"] == row["lang"] and 0 <= row["p"]["score"] <= 1
    assert np.allclose(languages.chances(np.array([[3.0, 1, 0], [0, 0, 0], [0, 2, 0]])).sum(axis=-1) <= 1.001, True)


def test_toxicity_of_unseen_texts(spark):
    made = lambda toxic, seed: text(seed, 40) + (" you stupid idiot" if toxic else "") + " " + text(-seed, 20)
    rows = [(made(i % 4 == 0, i), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("", None)], "text string, toxic int"))
    unseen = spark.createDataFrame([(made(True, 900), 1), (made(False, 901), 0), (None, 0), ("", 0)], "text string, rawPrediction int")
    for row in model.score(unseen).collect():
        assert (row["score"] >= toxicity.CUT) == bool(row["rawPrediction"])
    none = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert none.score(unseen).agg(F.max("score")).first()[0] == 0


@pytest.mark.parametrize("n_toxic", [1, 2])
def test_few_toxic_rows_still_give_a_model(spark, n_toxic):
    rows = [(text(i, 40), 0) for i in range(60)] + [(f"you stupid idiot {text(-i, 20)}", 1) for i in range(1, n_toxic + 1)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    scores = [r["score"] for r in model.score(spark.createDataFrame([rows[-1], rows[0]], "text string, toxic int")).collect()]
    assert scores[0] > scores[1]


def test_winnowing_keeps_the_rightmost_smallest_hash(spark):
    texts = ["", None, "a b c", text(5, 200), " ".join(random.Random(1).choices("ab", k=300)), "x " * 40, " " + text(5, 200)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    prints = {r["i"]: [tuple(p) for p in r["p"]] for r in df.select("i", winnowing.winnow(F.col("text")).alias("p")).collect()}
    single = {r["i"]: [tuple(p) for p in r["p"]] for r in df.select("i", winnowing.winnow(F.col("text"), window=1).alias("p")).collect()}
    for i in prints:
        hashes, kept = [h for h, _ in single[i]], []
        for at in range(max(len(hashes) - winnowing.WINDOW + 1, 1) if hashes else 0):
            window = hashes[at : at + winnowing.WINDOW]
            place = at + max(j for j, h in enumerate(window) if h == min(window))
            kept += [(hashes[place], place)] if (hashes[place], place) not in kept else []
        assert prints[i] == kept
    assert prints[3] == prints[6] and prints[0] == prints[1] == [] and len(prints[2]) == 1


def test_short_and_unspaced_texts_stay_alike_when_half_is_kept(spark):
    pairs = [("the quick brown fox jumps over it", "the quick brown fox met my old cat"), ("今天天气很好我们一起去公园散步吧", "今天天气很好我们一起去学校读书了")]
    df = spark.createDataFrame([*pairs, ("the quick brown fox", "今天天气很好我们一起去")], "a string, b string")
    likeness = [r[0] for r in df.select(winnowing.likeness(winnowing.winnow(F.col("a")), winnowing.winnow(F.col("b")))).collect()]
    assert 0 < likeness[0] < 1 and 0 < likeness[1] < 1 and likeness[2] == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.keep_one_of_each(none).count() == substrings.without_repeats(none).count() == 0
    assert packing.packed_sequences(none, packing.read_tokenizer()).count() == pseudonyms.pseudonymise(none, "k").count() == 0
    assert urls.judge_urls(none.select("doc_id", F.col("text").alias("url"))).count() == 0 and languages.fit_languages(none.withColumn("lang", F.lit("x"))) is None
    assert vector_search.top_products(none.select(F.col("doc_id").alias("vec_id"), F.array("doc_id").alias("vector")), F.lit(True)).count() == 0


CLASHING = ["_id", "_print", "_runs", "_cuts", "_rest", "row", "key", "kind", "found", "new", "count", "ruled", "id", "print", "_raw", "_features", "_leaning", "_calibrated", "_probability", "_predicted", "group", "fingerprint"]


def test_no_column_of_the_caller_is_lost_or_changed(spark):
    schema = "doc_id long, text string, url string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    texts = ["you idiot " * 5 + text(1, 60), "mail a@b.example " + text(1, 60), text(2, 80), "fine " * 9, None, ""]
    table = spark.createDataFrame([(i, t, f"http://x{i}.net/", *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)], schema)
    labels = [(f"you idiot number {i}" if i % 2 else f"kind words {i}", i % 2) for i in range(60)]
    results = {
        "simhash": simhash.keep_one_of_each(table), "substrings": substrings.without_repeats(table), "urls": urls.judge_urls(table), "pseudonyms": pseudonyms.pseudonymise(table, "k"),
        "toxicity": toxicity.fit_toxicity(spark.createDataFrame(labels, "text string, toxic int")).score(table),
    }
    for name, result in results.items():
        assert set(table.columns) <= set(result.columns), name
        for r in result.collect():
            assert [r[c] for c in CLASHING] == [f"{c}{r['doc_id']}" for c in CLASHING], name


@pytest.mark.parametrize("odd", [
    "a<|endoftext|>b", "  <|endoftext|>  x", "日本語 한국어", "a\u3000b\xa0 c", "t\t\t x \n\n\n y", "é" * 50, "x" * 50_000, " " * 5000 + "a", "I'll we've 'S", "👩‍👩‍👧 🇩🇪", "\x1c a\x85b", "١٢٣ ½", "",
])
def test_byte_encoder_equals_the_tokenizer(odd):
    source = packing.read_tokenizer()
    assert packing.byte_encoder(source).encode(odd, allowed_special="all") == Tokenizer.from_str(source).encode(odd, add_special_tokens=False).ids
