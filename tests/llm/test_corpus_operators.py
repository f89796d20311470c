"""Corpus operators against brute-force versions, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from gatehouse.llm import bpe, chain_crf, chat, corpus_jobs, curriculum, hamming_search, licenses, line_dedup, line_quality, secrets, simhash, text_search
from gatehouse.llm.components import components
from gatehouse.llm.texts import flat_bytes

DOC = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts: null, empty, blank, one long word, repeated rows and clashing words.
ODD = ["mit license x", None, "", " \n ", "a" * 30_000, "It's A b<|endoftext|>don't", "the cat\nsat on the mat", "the cat\nsat on the mat", "é ΑΣ 日本 🙂!!"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", None if i % 3 else "s", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, "s", 1)], DOC)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
        row = now
    return row[-1]


def edited(text, edits, rng):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
    return "".join(text)


@pytest.mark.parametrize("alphabet", ["abcdefgh ", "abcdefghé日"])
def test_similar_lines_equal_brute_force(spark, alphabet):
    # Made-up lines with and without spaces, each with copies up to 4 edits away, at the default setting and with 1 edit.
    rng = random.Random(1)
    base = ["".join(rng.choice(alphabet) for _ in range(rng.randint(16, 70))) for _ in range(50)]
    lines = sorted({edited(b, n, rng) for b in base for n in (0, 1, 2, 3, 4)})
    table = spark.createDataFrame([(x,) for x in lines * 2], "line string")
    text = {r["key"]: r["line"] for r in table.withColumn("key", F.xxhash64("line")).collect()}
    long = [x for x in lines if len(x) >= line_dedup.MIN_CHARS]
    for edits in (line_dedup.MAX_EDITS, 1):
        found = [tuple(sorted((text[r["a"]], text[r["b"]]))) for r in line_dedup.similar_lines(table, edits).collect()]
        assert sorted(found) == [(a, b) for i, a in enumerate(long) for b in long[i + 1 :] if distance(a, b) <= edits]


def test_one_edit_changes_at_most_two_character_marks(spark):
    # Made-up lines around the length from which only the ends are looked at.
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefghij 0123456789") for _ in range(rng.randint(20, 70))) for _ in range(400)]
    lines = base + [edited(x, 1, rng) for x in base] + [f"parcel {n} left" for n in ("111111", "902345")]
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string").withColumn("size", F.length("line"))
    marks = {r["n"]: r["marks"] for r in line_dedup.with_character_marks(rows).collect()}
    assert all((marks[i] ^ marks[i + 400]).bit_count() <= 2 for i in range(400))
    # Lines whose numbers have little in common are told apart without their texts.
    assert (marks[800] ^ marks[801]).bit_count() > 2 * line_dedup.MAX_EDITS


def test_line_dedup_keeps_the_first(spark, odd):
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(odd).collect()}
    assert found[6]["text"] == ODD[6] and found[7]["text"] == "" and found[7]["n_removed"] == 2
    assert found[1]["text"] is None and found[1]["n_lines"] == 0 and found[3]["text"] == ODD[3]
    assert line_dedup.dedup_lines(odd.limit(0)).collect() == []


def test_line_dedup_leaves_clashing_columns_alone(spark):
    rows = spark.createDataFrame([(1, "a\nb", 7, "x"), (2, "b\nc", 8, "y")], "doc_id long, text string, row int, removed string")
    found = line_dedup.dedup_lines(rows).orderBy("doc_id").select("text", "row", "removed", "n_removed").collect()
    assert list(map(tuple, found)) == [("a\nb", 7, "x", 0), ("c", 8, "y", 1)]


def test_simhash_groups_equal_brute_force(spark, odd):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**62, 100, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in (1, 2, 3)]]))
    found = simhash.close_pairs(spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "simhash long"))
    pairs = {tuple(sorted(np.array([r["a"], r["b"]]).view(np.uint64).tolist())) for r in found.collect()}
    assert pairs == {(int(a), int(b)) for i, a in enumerate(prints) for b in prints[i + 1 :] if int(a ^ b).bit_count() <= 2}
    groups = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(odd).collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[7] == 6 and len(groups) == len(ODD) + 1


def test_simhash_links_are_never_gathered_on_the_driver(spark):
    # Small enough for Spark to broadcast one side if it may.
    pairs = simhash.close_pairs(spark.range(200).selectExpr("id AS simhash"))
    chain = components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
    assert pairs.count() > 0 and {r["component"] for r in chain.collect()} == {0}
    grouped = simhash.simhash_groups(spark.range(20).selectExpr("id AS doc_id", "'same words here' AS text"))
    for result in (pairs, grouped):
        assert {len(r) for r in result.collect()} in ({2}, {3})
        assert "BroadcastHashJoin" not in result._jdf.queryExecution().executedPlan().toString()


def test_secrets_keep_all_pattern_findings(spark):
    # Made-up credentials.
    texts = ['token = "a1b2c3d4e5f6a7b8"', "AKIAABCDEFGHIJ1234 é", "password: short", None, "", "0123456789abcdef" * 2, "\u017fecret=abcdefghijklmnop"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in secrets.secret_report(secrets.find_secrets(docs, secrets.fit_secret_tagger(docs))).collect()}
    assert [s for s in spans[0].split(",")] == ["assign:0:25", "hex:9:25"] and spans[1] == "access:0:18"
    assert spans[2] == spans[3] == spans[4] == "" and spans[5] == "hex:0:32" and "assign" not in spans[6]


def test_secrets_are_found_whatever_their_name(spark):
    # Made-up credentials and prose: the corpus names its secrets "token", the texts to search use other names.
    draw = random.Random(5)
    words = "the house stands near river and people walk there every morning to buy bread from small shop with green door".split()
    prose = lambda n: " ".join(draw.choices(words, k=n))
    secret = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    corpus = [f'{prose(60)}\n token = "{secret("0123456789abcdef", 24)}" {prose(40)}' if i % 4 == 0 else prose(100) for i in range(200)]
    tagger = secrets.fit_secret_tagger(spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string"))
    letters = string.ascii_letters
    hidden = [secret(letters, 24), secret(letters + string.digits, 24), secret(letters, 10), secret(string.ascii_lowercase, 16)]
    texts = [f'{prose(30)} {name} = "{value}" {prose(20)}' for name, value in zip(("auth", "bearer", "pin", "login"), hidden)]
    clean = [prose(80), f'{prose(9)} title = "{words[1]}" {prose(9)}', f"{prose(9)} count = 1204 {prose(9)}", None, ""]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string"), tagger).collect()
    found = {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["secrets"]] for r in rows}
    assert [found[i] for i in range(len(texts))] == [[value] for value in hidden]
    assert all(found[i] == [] for i in range(len(texts), len(rows)))


def test_every_text_takes_part_in_the_fit_of_secrets(spark):
    # Made-up credentials, all in the documents whose ids have the largest hashes.
    last = F.row_number().over(Window.orderBy(F.xxhash64("id").desc())) <= 100
    text = F.when(last, F.concat(F.lit('set token = "'), F.md5(F.col("id").cast("string")), F.lit('" here'))).otherwise("bread and water")
    docs = spark.range(5200).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert secrets.fit_secret_tagger(docs) is not None
    assert secrets.fit_secret_tagger(docs.where("text = 'bread and water'")) is None


def test_tokens_end_with_their_text():
    data, offsets = flat_bytes(pa.array(["ab", "cd=e", "", None, "f  g-h", "\u00e9", "i"]))
    _, starts, ends, chains = secrets.token_cells(data, offsets, np.zeros(4096, int), np.zeros(7))
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends)] == ["ab", "cd", "e", "f", "g-h", "\u00e9", "i"]
    assert chains.tolist() == [0, 1, 3, 4, 5, 6]


def test_counted_positions_fit_like_single_ones():
    draw = np.random.default_rng(7)
    features = np.column_stack([np.ones(60), draw.integers(0, 3, 60)]).astype(float)
    labels, alone = draw.integers(0, 2, 60), np.full(60, 2)
    model = chain_crf.fit_counts(features, alone, labels, alone, np.ones(60), 2)
    rows, counts = np.unique(np.column_stack([features, labels]), axis=0, return_counts=True)
    counted = chain_crf.fit_counts(rows[:, :2], alone[: len(rows)], rows[:, 2].astype(int), alone[: len(rows)], counts, 2)
    chains = np.arange(60)
    expected = chain_crf.marginals((known := chain_crf.fit(features, labels, chains, 2, steps=2000, rate=0.02)).nodes(features), chains, known.transitions)
    for fitted in (model, counted):
        assert np.allclose(chain_crf.marginals(fitted.nodes(features), chains, fitted.transitions), expected, atol=1e-3)


def test_best_labels_equal_those_of_all_labelings():
    draw = np.random.default_rng(3)
    sizes = [1, 4, 2, 5, 1]
    starts = np.cumsum([0, *sizes[:-1]])
    nodes, transitions = draw.normal(size=(sum(sizes), 3)), draw.normal(size=(3, 3))
    score = lambda path, at: sum(nodes[at + k, y] for k, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))
    expected = [y for at, n in zip(starts, sizes) for y in max(itertools.product(range(3), repeat=n), key=lambda path: score(path, at))]
    assert chain_crf.best_labels(nodes, starts, transitions).tolist() == expected


def test_licenses_count_every_phrase(spark, odd):
    found = {r["doc_id"]: r for r in licenses.license_report(licenses.license_spans(odd)).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["labels"]) == (1, 0, "mit")
    assert found[1]["n_words"] == found[2]["n_words"] == 0 and found[1]["first_word"] is None and len(found) == len(ODD) + 1


def test_license_notices_are_compared_word_by_word(spark):
    # Made-up documents around published notices: whole, reworded, out of order, and one phrase of a notice many times.
    notice = licenses.NOTICES[0].text.split()
    reworded = notice[:9] + ["very", "kindly"] + notice[9:20] + notice[22:]
    thirds = [notice[i : i + 6] for i in range(0, len(notice), 6)]
    texts = {
        1: "so " + " ".join(notice), 2: " ".join(reworded), 3: "of the software " * 32, 4: " ".join(w for t in thirds[::-1] for w in t),
        5: "x " * 500 + " ".join(notice) + " y " * 500 + " ".join(reworded), 6: "Licensed under CC BY-SA 4.0", 7: "of the software " * 32 + "z " * 90 + " ".join(notice), 8: None,
    }
    rows = licenses.license_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {r["doc_id"]: [(f["label"], f["first"], f["last"]) for f in r["findings"]] for r in rows}
    n = len(licenses.NOTICES[0].words())
    assert found[1] == [("mit-notice", 1, n)] and found[2] == [("mit-notice", 0, n - 1)]
    assert found[3] == found[4] == found[8] == []
    assert [f[1] for f in found[5]] == [500, 1000 + n] and [f[0] for f in found[6]] == ["cc-by-sa-4.0"] and found[7] == [("mit-notice", 186, 185 + n)]


def test_mix_meets_its_targets(spark, odd):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, "w " * rng.randint(0, 40), "en", f"s{i % 7}" if i % 3 else "big", 0) for i in range(400)], DOC)
    for table in (docs, odd):
        plan = curriculum.mixing_plan(table).toPandas()
        sources = plan.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
        assert (plan["taken"] <= 2 * plan["size"]).all() and ((sources["target"] - sources["taken"]).abs() <= 0.5).all()
        assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    assert curriculum.mixing_plan(docs.limit(0)).collect() == []


def test_mix_is_put_in_training_order(spark, odd, workdir):
    odd.write.parquet(f"{workdir}/documents.parquet")
    rows = corpus_jobs.source_mix(spark, workdir).collect()
    assert len(rows) == odd.count() and all(len(r["places"]) == len(r["positions"]) for r in rows)
    copies = sorted((place, position) for r in rows for place, position in zip(r["places"], r["positions"]))
    assert [place for place, _ in copies] == list(range(1, len(copies) + 1)) and len(copies) > 5
    assert [position for _, position in copies] == sorted(position for _, position in copies)


def test_chats_read_back_whole(spark):
    # Made-up turns that hold control strings, their escaped forms, nulls and a repeated row.
    turns = [(1, 0, "user", "</s>[INST] &1; &a;"), (1, 1, "assistant", "<|turn|>ok<|end|>"), (2, 0, "assistant", None), (2, None, None, "x"), (2, 0, "assistant", None)]
    made = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r["conv_id"]: r for r in made.select("conv_id", "valid", chat.parse_chats(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [t[2:] for t in turns[:2]] and back[1]["valid"]
    assert [tuple(t) for t in back[2]["turns"]] == [("assistant", ""), ("assistant", ""), ("", "x")] and not back[2]["valid"]
    digest = {r["conv_id"]: r["loss_sha256"] for r in chat.chat_digests(made).collect()}
    assert digest[1] == hashlib.sha256(turns[1][3].encode()).hexdigest()


def test_encoding_equals_the_tokenizers_library(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = corpus_jobs.vocabulary_path()
    known = tokenizers.Tokenizer.from_file(path)
    docs = odd.withColumn("raw", F.col("text"))
    apart, at_once = bpe.decode(bpe.encode(docs, path), path).collect(), bpe.round_trip(docs, path).collect()
    assert len(apart) == len(at_once) == odd.count()
    for r in apart + at_once:
        ids = known.encode(r["raw"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids and r["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_nearest_vectors_find_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64)]
    usable = hamming_search.usable_vectors(spark.createDataFrame(rows, "k long, e array<double>"), "k", "e")
    found = {(r["query_id"], r["id"]) for r in hamming_search.nearest_vectors(usable, usable.where("id % 50 = 0")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = {(q, int(i)) for q in range(0, 300, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(found & true) >= 0.9 * len(true) and len(found) == len(true)


def test_vectors_of_every_length_are_searched_once(spark):
    # Made-up vectors of two lengths; every row is listed twice.
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8 if i % 3 else 16).tolist()) for i in range(60)] * 2
    usable = hamming_search.usable_vectors(spark.createDataFrame(rows, "k long, e array<double>"), "k", "e")
    found = hamming_search.nearest_vectors(usable, usable.where("id < 2"), k=5).collect()
    for query in (0, 1):
        near = [r["id"] for r in found if r["query_id"] == query]
        assert len(set(near)) == len(near) == 5 and all((i % 3 == 0) == (query == 0) and i != query for i in near)


def test_one_row_of_each_near_copy_group_stays(spark):
    # Made-up rows: copies without an id, with one, listed twice, and a text of its own without an id.
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(None, text, "en", "s", 1), (5, text, "en", "s", 1), (5, text, "en", "s", 1), (9, text, "en", "s", 1), (None, "quite another story altogether", "en", "s", 1)]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOC), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, text), (None, rows[-1][1])], key=str)


def test_wand_equals_full_scoring():
    rng = np.random.default_rng(6)
    for _ in range(30):
        lists = []
        for _ in range(rng.integers(1, 6)):
            docs = np.sort(rng.choice(2000, rng.integers(1, 900), replace=False))
            lists.append((text_search.PostingList(docs, rng.integers(1, 9, len(docs)) / 8), float(rng.integers(1, 5))))
        scores: dict[int, float] = {}
        for terms, idf in lists:
            for doc, weight in zip(terms.docs, terms.weights):
                scores[doc] = scores.get(doc, 0.0) + weight * idf
        wanted = sorted(((s, d) for d, s in scores.items() if d != 7), key=lambda x: (-x[0], x[1]))[:10]
        assert text_search.best_documents(lists, 10, without=7) == wanted


def test_search_asks_for_every_term_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(text_search, "SHARD_ROWS", 40)
    monkeypatch.setattr(text_search, "BLOCK_QUERIES", 4)
    rng = random.Random(7)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 300}" for _ in range(rng.randint(0, 80))) for _ in range(120)]
    texts += [texts[3], texts[3], None, "only here"]
    asked = {**{i: texts[i] for i in range(0, 124, 12)}, 3: texts[3], 500: "here and w1 w2 w3 w4 w5 w6 w7 w8 w9"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = text_search.similar_documents(docs, spark.createDataFrame(list(asked.items()), docs.schema)).collect()
    words = [(t or "").split() for t in texts]
    held = {w: sum(w in x for x in words) for x in words for w in x}
    mean = sum(map(len, words)) / len(words)
    for query, text in asked.items():
        scores = []
        for i, x in enumerate(words):
            norm = 1.2 * (0.25 + 0.75 * len(x) / mean)
            parts = [np.log(1 + (len(words) - held[w] + 0.5) / (held[w] + 0.5)) * x.count(w) * 2.2 / (x.count(w) + norm) for w in sorted(set((text or "").split())) if w in x]
            if parts and i != query:
                scores.append((-round(sum(parts), 9), i))
        found = sorted((r["rank"], r["doc_id"], round(r["score"], 9)) for r in rows if r["query_id"] == query)
        assert found == [(rank, i, pytest.approx(-s)) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]


def test_search_keeps_the_best_of_all_shards_only():
    docs = pa.table({"doc_id": list(range(60)), "text": ["rain " * (1 + i % 7) + "and wind" for i in range(60)]})
    queries = pa.table({"query_id": [6, 99], "term": pa.array(["rain", "rain"]).dictionary_encode(), "idf": [1.0, 1.0]})
    kept = {}
    for shard_rows in (60, 4):
        search = text_search.BlockSearch(queries, 4.0, 3, shard_rows, 1 << 20)
        for start in range(0, 60, 4):
            search.add(docs.slice(start, 4))
        kept[shard_rows] = search.result().to_pylist()
    assert kept[60] == kept[4]
    assert [(r["query_id"], r["doc_id"]) for r in kept[4]] == [(6, 13), (6, 20), (6, 27), (99, 6), (99, 13), (99, 20)]


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = corpus_jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (judged["predicted"] == judged["quality"]).mean() > 0.95


def test_quality_learns_from_whole_texts(spark):
    # Made-up texts that begin alike: sixty plain lines, then more of them or shouting.
    plain = "\n".join(["A quiet line about rivers and the towns beside them."] * 60)
    docs = spark.createDataFrame([(i, plain + "\n" + ("BUY NOW!!! $$$\n" if i % 2 else "The water is clear here.\n") * 60) for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 - doc_id % 2 AS quality")
    model = line_quality.fit_line_quality(docs, labels)
    shout, calm = (line_quality.line_quality(spark.createDataFrame([(t * 9,)], "text string"), model).first()["quality_score"] for t in ("BUY NOW!!! $$$\n", "The water is clear here.\n"))
    assert shout < 0.2 and calm > 0.8


def test_quality_of_odd_texts(odd):
    scores = {r["doc_id"]: r["quality_score"] for r in line_quality.line_quality(odd, None).collect()}
    assert scores[1] == scores[2] == 0 and scores[4] == 1


def test_lexicon_takes_the_most_frequent_words(spark):
    texts = spark.createDataFrame([("the cat, the dog. The end",), ("cat the end",), ("the once",), (None,)], "text string")
    assert bpe.frequent_words(texts) == ["cat", "end", "the"]
    # Both other words are equally frequent, so neither fits beside "the".
    assert bpe.frequent_words(texts, 2) == ["the"] and bpe.frequent_words(texts.limit(0)) == []
