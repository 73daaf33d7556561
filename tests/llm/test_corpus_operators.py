"""Each corpus operator on small made-up rows: nulls, empty and repeated texts, clashing columns, empty tables."""

import hashlib
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerlake.llm import encoding, exact_dedup, host_rules, main_text, near_dedup, packing, passages, quality_model, toxicity, web_archive
from sellerlake.llm.bpe import BytePairs
from sellerlake.llm.shared import vocabulary_text

RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randint(2, 9))) for _ in range(400)]
LONG = " ".join(RANDOM.choice(WORDS) for _ in range(3000))
BASE = " ".join(WORDS[:120])
TEXTS = [None, "", " ", "one", LONG, BASE, BASE, BASE + " more", "x " + BASE, "a" * 300, "a" * 70 + "b", "  two  spaces\n\nÀ日本🎉 don't <|endoftext|> 12", BASE[:200]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", 1) for i, t in enumerate(TEXTS)] + [(1, "", "kept", 1), (None, BASE, "kept", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(3)


def vocabulary(name):
    return vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    spec = vocabulary("word_bpe_49k.json")
    pieces = packing.pack(docs.where("doc_id > 1"), spec, ["doc_id"], capacity=256).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    whole = Tokenizer.from_str(spec)
    for i, text in list(enumerate(TEXTS))[2:]:
        assert [x for _, ids in sorted(parts[i]) for x in ids] == whole.encode(text, add_special_tokens=False).ids + [1]
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        total = sum(places[-1])
        assert total == 256 or total & (total - 1) == 0
    assert packing.pack(docs.limit(0), spec, ["doc_id"]).isEmpty()


def test_best_fill_reaches_the_highest_sum():
    assert sum(n * k for n, k in packing.best_fill({7: 1, 5: 2, 4: 1}, 16).items()) == 16
    assert packing.best_fill({9: 3}, 20) == {9: 2}


def test_encoding_equals_the_tokenizer_and_decodes(docs):
    from tokenizers import Tokenizer

    spec = vocabulary("byte_bpe_50k.json")
    whole = Tokenizer.from_str(spec)
    found = encoding.encode(docs.where("doc_id is not null"), spec, ["doc_id"], lexicon_words=50).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids and r.decoded == text


def test_decoding_takes_little_more_memory_than_its_text():
    coder = BytePairs(vocabulary("byte_bpe_50k.json"))
    text = "the quick brown fox " * 200_000
    ids, counts = coder.encode(pa.array([text, "", text]))
    coder.decode(ids[:1], np.array([1]))
    tracemalloc.start()
    found = coder.decode(ids, counts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [text, "", text] and most < 12 * 2 * len(text)


def test_exact_duplicates(docs):
    found = {r.doc_id: r for r in exact_dedup.duplicates(docs).collect()}
    assert (found[5].keep_id, found[5].group_size, found[5].kept, found[6].kept) == (6, 3, False, True)
    assert found[0].keep_id == 1 and found[0].group_size == 3 and found[None].kept is False
    assert found[3].text_sha256 == hashlib.sha256(b"one").hexdigest()
    one_each = exact_dedup.distinct_texts(docs)
    assert one_each.columns == docs.columns and one_each.count() == len({t or "" for t in TEXTS})


def test_directory_splits_only_overfull_buckets():
    slots = dict(exact_dedup.directory({0: 10, 1: 10, 60_000: 5}, capacity=10))
    assert len(slots) == 65_536 and slots[0] == 0 and slots[1] == 1 and slots[60_000] == slots[40_000]


def test_small_tables_fill_many_buckets(spark):
    table = spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    buckets = exact_dedup.entries(table, "doc_id", "text", []).select("bucket").distinct().count()
    assert buckets >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_near_duplicates_match_brute_force(docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width=2).collect()}
    sets = {i: set(near_dedup.shingles(t, 2).tolist()) for i, t in enumerate(TEXTS)}
    for i, own in sets.items():
        linked = [j for j, other in sets.items() if own and other and 100 * len(own & other) >= 80 * len(own | other)]
        assert found[i].n_shingles == len(own) and found[i].component_id == min(linked, default=i)


def test_repeated_passages_match_brute_force(docs):
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    first = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) < i:
                gone[s:s + 50] = [True] * 50
        assert bytes(found[i].kept_bytes) == bytes(b for b, g in zip(data, gone) if not g) and found[i].n_removed == sum(gone)
    assert found[None].n_removed == 0


def test_host_rules(spark):
    good = " ".join(WORDS[:30])
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, None if i % 10 else good, "poor") for i in range(40)] + [(200, "a " * 12, None)]
    found = {r.doc_id: r for r in host_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()}
    assert found[0].kept and not found[100].base_failed and not found[100].kept and not found[200].kept
    assert found[200].n_repeat_words == 12


def test_classifiers_on_held_out_rows(spark):
    rows = []
    for i in range(400):  # made-up insults and symbols stand for what the labels mark
        words = [RANDOM.choice(WORDS) for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 > 0
        words[10:12] = ["nastyword", "vileword"] if toxic else words[10:12]
        rows.append((i, " ".join(words) if good else " $$ ".join(words), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    fit, rest = table.where("doc_id < 300"), table.where("doc_id >= 300").unionByName(table.limit(1).withColumn("text", F.lit(None).cast("string")))
    good = quality_model.score(rest, quality_model.fit(fit.select("doc_id", "text"), fit.select("doc_id", "quality"))).where("text is not null")
    assert good.where("(score >= 0.5) != (quality = 1)").isEmpty()
    bad = toxicity.score(rest, toxicity.fit(fit.select("doc_id", "text"), fit.select("doc_id", "toxic")), ["doc_id", "toxic", "text"])
    assert bad.where("score is null").isEmpty() and bad.where("text is not null and (score >= 0.5) != (toxic = 1)").count() <= 3


def test_rare_toxic_words_and_pairs_count(spark):
    rows = [(i, " ".join(RANDOM.choice(WORDS) for _ in range(60)), int(i % 4 == 0)) for i in range(400)]
    rare = {i: " rareinsult" if i < 12 else " rudely meant" for i in [j for j, _, toxic in rows if toxic][:20]}  # made-up insults
    rows = [(i, text + rare.get(i, " nastyword" if toxic else " rudely said" if i % 2 else " kindly meant"), toxic) for i, text, toxic in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    texts = [BASE, BASE + " rareinsult", BASE + " rudely kindly meant", BASE + " kindly rudely meant"]
    found = dict(map(tuple, toxicity.score(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), model, ["doc_id"]).collect()))
    assert found[1] > found[0] and found[3] > found[2]


def test_all_labelled_texts_but_the_calibration_sample_are_counted(spark):
    rows = [(i, "".join("abcdefghij"[int(d)] for d in str(i)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), sample=10)
    assert model.weights.count() == 2 * 390  # each text's only word, and the same at its start


def test_fitting_leaves_no_join_with_all_weights_on_disk(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def held() -> int:
        return sum(os.path.getsize(f) for f in str(disk.getAllFiles().mkString("\n")).split("\n") if f.endswith(".data") and os.path.exists(f))

    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows = [(i, " ".join(word() for _ in range(300)), i % 2) for i in range(200)]  # made-up words, half of the texts marked toxic
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    before, limit = held(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # the weights count as too large to send round
    try:
        toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert held() - before < 200_000


def test_scoring_shuffles_the_words_but_not_the_weights(spark):
    docs = spark.createDataFrame([(i, f"{BASE} {'vileword' * (i % 2)}", i % 2) for i in range(40)], "doc_id long, text string, toxic int")  # a made-up insult
    model, limit = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # the weights count as too large to send round
    try:
        plan = toxicity.ratios(docs, model, ["doc_id"], "text")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(name#") == 1


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav>{0}<h1>Title &amp; more</h1><p>First   <b>words</b> of the text here.</p>"
            "<div class='ad box'>Buy this</div><form>Name</form><p>Last words of the text.</p>{1}<footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, page.format("<article>", "</article>"), "x"), (2, page.format("", ""), "x"), (3, None, "x"), (4, "<p", "x")], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert found[1] == found[2] == "Title & more\n\nFirst words of the text here.\n\nLast words of the text."
    assert found[3] == ""


@pytest.mark.parametrize("name", ["layout has-sidebar", "site no-sidebar", "post comments-open", "page sidebar"])
def test_layout_round_an_article_stays(name):
    text = "<p>" + " ".join(WORDS[:50]) + "</p>"
    for inner in (f"<article>{text}</article>", text):
        page = f"<body><nav>Menu</nav><div class='{name}'>{inner}<div class='comments-area'>Reader words</div></div></body>"
        assert main_text.main_text(page, {}) == " ".join(WORDS[:50])
    assert main_text.main_text(f"<main><article>{text}</article><div id=comments>{text * 3}</div></main>", {}) == " ".join(WORDS[:50])


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(2, "u", "same"), (1, "v\r\nw", "same"), (3, None, None), (4, "x", "é" * 999)], "page_id long, url string, html string")
    found = {r.page_id: r for r in web_archive.archived(pages).collect()}
    assert (found[1].record_type, found[2].record_type, found[2].refers_to, found[2].payload_bytes) == ("response", "revisit", 1, 4)
    assert bytes(found[4].payload).decode() == "é" * 999 and found[3].payload_bytes == 0
    assert found[1].payload_digest == found[2].payload_digest == web_archive.base32(hashlib.sha1(b"same").hexdigest())
