"""Each operator on small invented rows, compared with a plain computation, odd rows among them."""

import hashlib
import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from tokenizers import Tokenizer

from wxarchive.llm import bpe, class_model, components, exact, language, licenses, near_texts, near_vectors, packing, toxicity, urls
from wxarchive.llm.shared import stored
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, row string"
WORDS = "river stone cloud amber winter market garden silver thunder paper orange violet harbour lantern".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 4000)
    edited = long.replace("river1 ", "ocean ", 3)
    rows = [(1, long), (2, edited), (3, None), (4, ""), (5, "a  b\n\n c"), (6, "ab c"), (6, "ab c"), (None, prose(2, 60)), (8, " \t"), (9, "漢字 <|endoftext|> é")]
    return spark.createDataFrame([(i, t, "en", None, "x") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path) as f:
        own = bpe.Codec(f.read())
    theirs, r = Tokenizer.from_file(path), random.Random(3)
    texts = ["".join(r.choice("ab'sS tT1 2!?\n\té漢<|>\x1c ") for _ in range(r.randrange(90))) for _ in range(500)]
    for text in [*texts, "x" * 300 + "é" * 99, " <|endoftext|>  a", "漢字かな" * 50]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
        if name.startswith("byte"):
            assert own.decode(own.encode(text)) == text


def test_packed_pieces_cover_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs, path, 2, length=64).toPandas()
    places = sorted((s * 64 + o, n) for s, o, n in zip(pieces.sequence_id, pieces.offset, pieces.length))
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    whole = Tokenizer.from_file(path).encode(docs.filter("doc_id = 1").first().text, add_special_tokens=False).ids
    own = pieces[pieces.doc_id == 1].sort_values("start")
    assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*whole, 2]
    assert packing.pack(docs.limit(0), path, 2).count() == 0


def test_the_longest_url_rule_decides(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("a.org", "/en/1", "block")]
    given = {"http://x.A.org/en/12?q": "block", "http://a.org/en/2": "allow", "http://ba.org/en/1": "allow", "http://a.org": "none", None: "none", "a.org/en/1": "none"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(given)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge(spark, pages, rules, default="none").collect()}
    assert [found[i] for i in range(len(given))] == list(given.values())


def test_license_phrases_and_containment():
    n, found = licenses.detect("The GNU General Public License, version 3.0 only. All rights\nreserved; MIT License")
    assert n == 14
    assert {(d.label, d.start) for d in found} == {("gpl-3.0-only", 1), ("gpl", 2), ("reserved", 9), ("mit", 12)}
    assert licenses.detect("") == (0, [])


def test_exact_groups_ignore_white_space(docs):
    found = exact.deduplicate(docs).toPandas()
    assert len(found) == docs.count()
    assert found[found.doc_id.isin([3, 4, 8])].keep_id.tolist() == [8, 8, 8]  # the longest original stays
    assert found[found.doc_id.isin([5, 6])].kept.sum() == 1
    assert hashlib.sha256(b"abc").hexdigest() in set(found.text_sha256)
    assert exact.deduplicate(docs.limit(0)).count() == 0


def test_near_copies_share_a_class(docs):
    found = near_texts.near_duplicates(docs).toPandas()
    classes = {int(i): c for i, c in zip(found.doc_id.fillna(-1), found.class_id)}
    assert classes[2] == 1 and len(found) == docs.count()
    assert found[found.doc_id == 6].kept.sum() == 1 and found[found.doc_id.isin([3, 4, 8])].kept.all()


def test_runs_added_in_front_count_up_to_the_limit():
    runs = np.random.default_rng(4).integers(1, 1 << 63, 100, np.uint64)
    assert near_texts.aligned_similarity(runs[20:], runs) == near_texts.aligned_similarity(runs[:80], runs) == 0.8


def test_short_near_copies_share_a_class(spark):
    short = [prose(100 + i, 8 + i % 2) for i in range(200)]
    longer = [f"{t} extra" if i % 4 < 2 else f"extra {t}" for i, t in enumerate(short)]
    docs = spark.createDataFrame(list(enumerate(short + longer)), "doc_id long, text string")
    found = near_texts.near_duplicates(docs).toPandas()
    assert (found.class_id == found.doc_id % 200).all()


def test_classes_of_a_large_group_equal_all_pairs(spark):
    r = random.Random(8)
    base = prose(7, 150).split()
    texts = []
    for _ in range(400):  # made-up variants of one text, from nearly equal to hardly alike
        words, edits = list(base), r.choice([1, 2, 4, 6, 9])
        for _ in range(edits):
            words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
        texts.append(" ".join(words))
    runs = [near_texts.labelled_runs(t) for t in texts]
    own = list(range(len(texts)))
    for i in own[:]:
        for j in range(i):
            similar = near_texts.aligned_similarity(runs[i], runs[j]) >= near_texts.SIMILARITY
            if similar:
                differing = sum((a ^ b).bit_count() for a, b in zip(*(np.array(near_texts.signature(runs[k])).view(np.uint64).tolist() for k in (i, j))))
                assert 9 * differing <= len(runs[i]) + len(runs[j])
                a, b = sorted((own[i], own[j]))
                own = [a if c == b else c for c in own]
    assert 20 < len(set(own)) < 380
    found = near_texts.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.class_id for r in found.orderBy("doc_id").collect()] == own


def test_texts_that_share_many_buckets_meet_once(spark):
    rows = [(b, n, n, [0] * near_texts.SIGNATURE_WORDS, 50, list(range(12))) for b in range(12) for n in range(1, 40)]
    own = spark.createDataFrame(rows, "bucket long, node long, component long, signature array<long>, size int, buckets array<long>")
    leaders = own.filter("node = IF(bucket < 6, 1, 2)").drop("buckets")
    leaders = leaders.select("bucket", *(F.col(c).alias(f"{c}_a") for c in ("node", "component", "signature", "size")))
    found = near_texts.candidates(own, leaders)
    buckets = {(r.a, r.b): r.buckets for r in found.collect()}
    assert buckets == {(1, 2): 12} | {(a, b): 6 for a in (1, 2) for b in range(3, 40)}
    tree = found._jdf.queryExecution().optimizedPlan().toString()
    assert "array_min(array_intersect(buckets" in tree  # a condition of the join, which makes one row for each leader's pair


def test_words_are_classed_in_one_row_for_each_chunk_and_share(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CHUNK_TOKENS", 500)
    texts = [(str(i), prose(i, 120), i % 5 > 0) for i in range(20)]
    chunks = stored(class_model.in_chunks(spark.createDataFrame(texts, "key string, text string, training boolean").coalesce(1)))
    units = spark.sparkContext.broadcast({})
    classes = np.arange(class_model.WORD_UNITS + class_model.ENDING_UNITS) % class_model.CLASSES
    rows = class_model.classify(chunks, units, classes, np.ones((class_model.CLASSES, class_model.CLASSES))).collect()
    assert 1 < chunks.count() and len(rows) <= chunks.count() ** 2
    words = {w for _, t, training in texts if training for w in class_model.words_of(t)}
    assert sum(sum(r.words_in or []) for r in rows) == len(words)


def test_word_scores_equal_a_plain_count(docs):
    found = class_model.score(docs, F.coalesce(F.col("doc_id") != 9, F.lit(True))).toPandas()
    texts = {i: t or "" for i, t in docs.select("doc_id", "text").toPandas().itertuples(index=False)}
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    counts = Counter(w for i, t in rows if i != 9 for w in class_model.words_of(t))
    total, distinct = sum(counts.values()), len(counts)
    for i in (1, 4, 9):
        words = class_model.words_of(texts[i])
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        own = found[found.doc_id == i].iloc[0]
        assert own.base_score == pytest.approx(base) and own.n_known == sum(counts[w] > 0 for w in words)


def test_word_scores_without_rows_or_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert class_model.score(docs.limit(0), F.lit(True)).collect() == []
    found = class_model.score(docs, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found} == {(1, 3, 0, 0), (2, 1, 0, 0)}


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    r = random.Random(5)
    some = lambda kind: f"{kind}{int(600 * r.random() ** 2)}xyz"  # all with one ending, high numbers rare
    texts = [" ".join(f"the {some('n')} will {some('v')}" for _ in range(60)) for _ in range(200)]
    right = " ".join(f"the n{i}xyz will v{i}xyz" for i in range(570, 600))
    swapped = " ".join(f"the v{i}xyz will n{i}xyz" for i in range(570, 600))
    docs = spark.createDataFrame([*enumerate(texts), (1000, right), (1001, swapped)], "doc_id long, text string")
    scores = lambda: {x.doc_id: x for x in class_model.score(docs, F.col("doc_id") < 1000).collect()}
    found = scores()
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1001].score + 10
    monkeypatch.setattr(class_model, "CHUNK_TOKENS", 500)  # how texts are put into chunks changes nothing
    parted = scores()
    assert all(parted[i].score == pytest.approx(found[i].score) and parted[i].n_known == found[i].n_known for i in found)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((40, 8)).repeat(5, axis=0) + 0.05 * rng.standard_normal((200, 8))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, x[0].tolist(), None)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (u @ u.T >= 0.98) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    links = np.r_[links.sum(axis=1) - 1, 0, 0, 0, 0]
    assert found.sort_values("vec_id").n_links.tolist() == links.tolist()


def test_chained_vectors_share_a_component(spark):
    degrees = [0, 20, 10, 100, 140, 130, 110, 120, 200]  # neighbours ten degrees apart are linked
    rows = [(i, [float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))], 1) for i, d in enumerate(degrees)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    found = found.sort_values("vec_id")
    assert found.component_id.tolist() == [0, 0, 0, 3, 3, 3, 3, 3, 8]
    assert found[found.kept].vec_id.tolist() == [0, 3, 8]


def test_toxicity_learns_marking_words(spark):
    rows = [(i, prose(i, 40) + (" grubworm mudbrain" if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]  # invented insults
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows[:200]], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity.score(F.col("text"), toxicity.fit(docs, labels)).alias("s")).toPandas()
    assert ((scored.s >= 0.5) == (scored.doc_id % 4 == 0)).mean() > 0.98
    assert toxicity.fit(docs, labels.limit(0)) is None


def test_text_outweighs_a_wrong_declaration(spark):
    texts = {"en": "the weather of the north and the sea", "de": "das wetter und die nacht ist schön"}
    rows = [(i, texts["en" if i % 2 else "de"], "en" if i % 2 else "de", "h", "x") for i in range(60)]
    rows += [(60, texts["de"] * 3, "en", None, None), (61, None, "de", None, None)]
    found = {r.doc_id: r.language for r in language.identify_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[60] == "de" and found[61] == "de" and found[1] == "en"


def test_texts_in_no_known_language_are_dropped(spark):
    import corpus_pipeline

    texts = {"en": "the weather of the north and the sea", "de": "das wetter und die nacht ist schön"}
    rows = [(i, f"{texts['en' if i % 2 else 'de']} " * 50, "en" if i % 2 else "de", "h", "x") for i in range(200)]
    # Made up for the test: junk and foreign scripts that declare a known language, then short clean texts.
    odd = ["%$#@ 9f8a7s6d5f 0x0x xkqzj vvwq zzkp", "Привет мир, как дела сегодня", "漢字かな交じり文です今日は"]
    rows += [(200 + i, t, "de", "h", "x") for i, t in enumerate(odd)]
    rows += [(300, "the north", "en", "h", "x"), (301, "die nacht", "de", "h", "x")]
    kept = corpus_pipeline.drop_unknown_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(200), 300, 301]


def test_a_language_of_few_rows_is_found(spark):
    rare = "tämä lause kertoo säästä ja merestä, ja yöllä tuulee " * 30
    rows = [(i, "the weather of the north and the sea", "en", "h", "x") for i in range(3000)]
    rows += [(3000, rare, "fi", "h", "x"), (3001, rare, "fi", "h", "x"), (3002, rare[:200], None, "h", "x")]
    found = {r.doc_id: r.language for r in language.identify_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in (0, 3000, 3001, 3002)] == ["en", "fi", "fi", "fi"]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000 + i, 1000) for i in range(1, 200)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (5, 3), (3, 5)], "a long, b long").repartition(7)
    found = dict(components.components(links).collect())
    expected = {i: 100 for i in range(100, 401)} | {1000 + i: 1000 for i in range(200)} | {3: 3, 5: 3}
    assert found == expected
