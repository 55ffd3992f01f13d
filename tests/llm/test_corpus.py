"""Corpus operators against brute force, library results and hand-written cases."""

from __future__ import annotations

import collections
import itertools
import json
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.llm import bpe, decontaminate, exact, graph, html, lines, near, pii, suffixes, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def documents(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").toPandas().astype(object).values.tolist()


@pytest.fixture(scope="module")
def awkward(spark):
    """Null ids and texts, blanks, repeats, and columns named like results."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (3, None), (4, ""), (5, " \n "), (6, passage), (7, passage + " end"), (None, None)]
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in rows], "doc_id long, text string, keep_id string, score double")


def test_encoding_equals_the_tokenizers_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoder = bpe.Encoder(json.load(open(path, encoding="utf-8")))
    random.seed(1)
    # Made-up character soup around the rules of the vocabulary.
    soup = "abcdeFGH  \n\t'stre0123_-.,!?<|>" + "".join(map(chr, (0xB2, 0xBD, 0xC9, 0x301, 0x3A3, 0x3C2, 0x130, 0x6F22, 0x1F642, 0x1C, 0x85, 0xA0, 0x3000)))
    texts = [t or "" for _, t in documents[:300]] + ["".join(random.choices(soup, k=random.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 3000, "<|startoftext|>Hi<|endoftext|>", "don't I'LL"]
    ids = encoder.encode(texts)
    assert [i.tolist() for i in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    decoded = encoder.decode(pa.array(ids)).to_pylist()
    assert decoded == [library.decode(i.tolist(), skip_special_tokens=False) for i in ids]


def test_exact_copies(spark, odd, documents):
    groups = collections.defaultdict(list)
    for doc, text in documents:
        groups[text or ""].append(doc)
    want = sorted((str(d), max((x for x in g if x == x and x is not None), default=None), len(g)) for g in groups.values() for d in g)
    got = sorted((str(r.doc_id), r.keep_id, r.group_size) for r in exact.exact_copies(spark, odd).collect())
    assert [g[1:] for g in got] == [w[1:] for w in want]


def test_dropping_copies_keeps_one_row_of_each_text(awkward):
    kept = exact.drop_copies(awkward)
    assert kept.columns == awkward.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted({r.text or "" for r in awkward.collect()})


def test_shared_lines_equal_the_plain_join(spark, odd):
    duck = duckdb.connect()
    duck.execute(f"create view documents as select * from '{odd}/documents.parquet'")
    want = collections.Counter(map(str, duck.execute(lines.LINE_CLEANUP_SQL).fetchall()))
    assert collections.Counter(str(tuple(r)) for r in lines.line_cleanup(spark, odd).collect()) == want


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_perfect_hash_is_minimal(count):
    keys = np.random.default_rng(count).integers(0, 1 << 63, count).astype(np.uint64)
    index = lines.PerfectHash.unpacked(lines.PerfectHash.of(keys).packed())
    assert sorted(index.slots(keys).tolist()) == list(range(count))


def test_shards_have_copies_for_all_tasks():
    assert [lines.copies_of(*case) for case in ((1, 8), (1, 200), (3, 200), (500, 200))] == [16, 200, 67, 16]


def near_groups(documents):
    """Rows (id, set size, smallest linked id) by comparing every document with all that share a shingle."""
    sets, holders = [], collections.defaultdict(list)
    parent = list(range(len(documents)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for number, (_, text) in enumerate(documents):
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
        for other, both in collections.Counter(o for s in sets[number] for o in holders[s]).items():
            if 100 * both >= 75 * (len(sets[number]) + len(sets[other]) - both):
                parent[root(number)] = root(other)
        for s in sets[number]:
            holders[s].append(number)
    names = {}
    for number, (doc, _) in enumerate(documents):
        if doc is not None and doc == doc:
            names[root(number)] = min(names.get(root(number), doc), doc)
    return collections.Counter((str(d), len(s), names.get(root(n)) if s else d) for n, ((d, _), s) in enumerate(zip(documents, sets)))


def test_near_duplicates_equal_brute_force(spark, odd, documents):
    got = collections.Counter((str(r.doc_id), r.n_shingles, r.component_id) for r in near.near_duplicate_groups(spark, odd).collect())
    assert got == near_groups(documents)


def test_edited_copies_around_the_threshold_are_linked_exactly(spark):
    # Made-up texts: edits of one original, which is missing itself, and second edits of those.
    random.seed(3)
    original, rows = [f"w{i}" for i in range(200)], []
    for number in range(300):
        source = random.choice(rows)[1].split() if number % 3 == 0 and rows else original
        text = list(source[: random.choice((200, 190, 170))])
        for place in random.sample(range(len(text)), random.randint(1, 14)):
            text[place] = f"x{random.randint(0, 400)}"
        rows.append((number, " ".join(text)))
    want = near_groups(rows)
    assert 20 < len({c for _, _, c in want}) < 280
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert collections.Counter((str(r.doc_id), r.n_shingles, r.component_id) for r in near.near_duplicates(docs).collect()) == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in graph.components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_passages_are_linked_past_documents_that_share_a_part(spark):
    # Made-up words: the middle document has only a part of what the outer two share.
    rows, want = [], set()
    for case, (length, part) in enumerate([(50, slice(0, 45)), (50, slice(5, 50)), (60, slice(8, 53)), (400, slice(150, 210)), (400, slice(0, 350))] * 12):
        shared = [f"s{case}x{i}" for i in range(length)]
        for n, middle in enumerate((shared, shared[part], shared)):
            rows.append((3 * case + n, " ".join([f"a{case}x{n}", *middle, f"z{case}x{n}"])))
        want.add((3 * case, 1, 3 * case + 2, 1, length))
    found = {tuple(r) for r in suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert want <= found


def test_every_place_of_a_repeated_passage_is_linked(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(doc, " ".join(f"{passage} d{doc}n{i}" for i in range(count))) for doc, count in ((1, 4), (2, 3), (3, 5))]
    found = suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = {(r.a, r.a_start) for r in found} | {(r.b, r.b_start) for r in found}
    assert places == {(doc, 61 * i) for doc, count in ((1, 4), (2, 3), (3, 5)) for i in range(count)}
    assert {r.n_words for r in found} == {60}


def test_benchmark_items_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog and then runs home to sleep in the sun"
    edited = item.replace("quick", "quikc").upper()
    docs = spark.createDataFrame([(1, f"so {item}."), (2, f"x {edited} y"), (3, item[:60]), (4, None), (None, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_items(docs, items).collect()} == {(1, 9, 0), (2, 9, 2)}
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(docs, items).count() == 3


def test_an_item_is_compared_at_every_place_that_a_piece_suggests():
    item = "the quick brown fox jumps over the lazy dog and then runs home to sleep in the sun"
    searcher = decontaminate.Searcher([(9, item)], 0.06)
    assert [searcher.search(item[cut:]) for cut in (0, 1, 2, 4, 5)] == [{9: 0}, {9: 1}, {9: 2}, {9: 4}, {}]
    # The first piece stands again in the middle, and only that place is free of edits.
    parts = ["see the old man ", "who has a hat on", "see the old man ", "go up a big hill", " to find his dog"]
    edited = "".join(part if i == 2 else part.replace("a", "q", 1).replace("his", "hxs") for i, part in enumerate(parts))
    assert decontaminate.Searcher([(9, "".join(parts))], 0.06).search(f"so {edited}") == {9: 4}


def test_short_items_are_found_as_whole_words(spark):
    texts = ["He asked: What is  2+2? Four.", "what is 2+2", "what is 2+21?", "somewhat is 2+2?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 2+2"), (2, " "), (3, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_items(docs, items).collect()} == {(0, 1, 0), (1, 1, 0)}


def test_page_text(spark):
    page = """<head><title>x</title></head><body><header><a href=/>Home</a> My site</header><div class="post"><h2>Title</h2>
    <p>This is the story of a man who was in the house when it was on fire, and what he did about it &amp; why.<p>Short one.</p></div>
    <aside>All of the things that are of no use to the reader of this page.</aside><div class="comments"><p>I think that this is
    the best of it and I will be back for more of it.</div><script>var t = "</p>";</script><footer>(c)</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, "plain")], "page_id long, html string")
    found = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert found[1].split("\n") == ["Title", "This is the story of a man who was in the house when it was on fire, and what he did about it & why.", "Short one."]
    assert found[2] == "" and found[3] == "plain"


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'form id="aspnetForm"', "div"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_page_text_inside_layout_wrappers(wrapper, element):
    story = "This is the story of a man who was in the house when it was on fire, and what he did about it."
    comment = "I think that this is the best of it and I will be back for more of it, as it was so good to read."
    page = f"""<body><nav><a href=/>Home</a></nav><{wrapper}><{element}><p>{story}</p></{element}>
    <div class="comments"><article class="comment"><p>{comment}</p></article></div></{wrapper.split()[0]}><footer>(c)</footer>"""
    assert html.main_text(page) == story


def test_toxicity_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert all(zlib.crc32(str(d).encode()) % 5 == 0 for d in scored.doc_id)
    toxic = scored[scored.toxic == 1].predicted.mean()
    clean = scored[scored.toxic == 0].predicted.mean()
    assert toxic > 0.85 and clean < 0.05


def test_certain_spans_equal_brute_force(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, span):
        digits = re.sub("[^0-9]", "", span)
        if kind == "ip":
            return all(int(p) <= 255 for p in span.split("."))
        if kind == "card":
            total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    random.seed(2)
    # Invented contacts and the card numbers that payment firms publish for tests.
    parts = ["a@b.c", "1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (377) 555-0271", " ", chr(0x1F642), "x.y@", "..", "-", "+", "1", "999.1.2.3"]
    texts = [(i, "".join(random.choices(parts, k=random.randint(0, 9)))) for i in range(1000)] + [(2000, "1 " * 50000), (2001, None)]
    found = {r.doc_id: r for r in pii.scanned(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for doc, text in texts:
        for kind, pattern in patterns.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
            assert [(s.start, s.stop) for s in found[doc][kind]] == want


def test_addresses_with_zero_parts(spark):
    texts = ["10.0.0.1", "0.0.0.0", "00.1.2.3", "127.0.0.1", "192.168.000.7", "0256.0.0.1", "10.0.0.999"]
    rows = pii.scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {texts[r.doc_id] for r in rows if [(s.start, s.stop) for s in r.ip] == [(0, len(texts[r.doc_id]))]} == set(texts[:5])


def test_parity_maps_never_differ_by_more_than_the_sets():
    random_ = np.random.default_rng(5)
    for size in (1, 40, 300, 5000):
        a = random_.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 4 :], random_.integers(0, 1 << 63, size // 3, dtype=np.uint64)])
        bits = np.unpackbits((near.parity_map(a) ^ near.parity_map(b)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))
    assert not near.parity_map(np.zeros(0, np.uint64)).any()


def test_long_repetitive_texts_are_encoded_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.Encoder(json.load(file))
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    letters = random.Random(3)
    texts = ["ha" * 20_000, "a" * 30_001, "aab" * 9_999, "".join(letters.choices("acgt", k=30_000)), "".join(letters.choices("etaoinsh", k=5_000))]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(["a" * 1_000_000])[0])


def test_long_runs_and_many_shared_lines_take_linear_time(spark):
    # The address and the lines are made up for the test.
    run = "x" * 1_000_000
    docs = spark.createDataFrame([(1, f"{run} a@b.example {'7' * 100_000}.1"), (2, f"{run}@b.example")], "doc_id long, text string")
    found = {r.doc_id: (r.email[0].start, r.email[0].stop) for r in pii.find_personal_data(docs).collect()}
    assert found == {1: (1_000_001, 1_000_012), 2: (0, 1_000_010)}
    shared = "\n".join(f"line {i}" for i in range(100_000))
    docs = spark.createDataFrame([(i, f"own {i}\n{shared}\nlast") for i in range(3)], "doc_id long, text string")
    cleaned = lines.drop_shared_lines(docs.unionByName(docs.limit(0)), min_docs=3)
    assert {(r.doc_id, r.text, r.n_dropped) for r in cleaned.collect()} == {(i, f"own {i}", 100_001) for i in range(3)}


def test_dropping_copies_keeps_columns_named_like_the_results(spark):
    docs = spark.createDataFrame([(1, "a", "x", 0.5), (2, "a", "y", 1.5), (3, "b", None, 2.5)], "doc_id long, text string, keep_id string, group_size double")
    kept = exact.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [(2, "a", "y", 1.5), (3, "b", None, 2.5)]


STORY = "This is the story of a man who was in the house when it was on fire, and what he did about it."


@pytest.mark.parametrize(
    "page, text",
    [
        ("<html><head><title>Not this</title><meta x=1><body><p>{s}", "{s}"),
        ("<p>{s}</p> a < b and c", "{s}\na < b and c"),
        ("<p title=it's>{s}</p>", "{s}"),
        ("<svg width=3><p>{s}</p><iframe src=x><p>{s}", "{s}\n{s}"),
        ("<p>{s}</p><select><option>One<option>Two<p>{s}</p>", "{s}\n{s}"),
        ("<article><p>{s}</p><p><a href=x>The whole report</a></p><p>{s}</p></article>", "{s}\nThe whole report\n{s}"),
        ("<article><p>{s}</p><ul><li><a href=x>More</a><li><a href=y>Even more</a></ul></article>", "{s}"),
        ("<nav><a href=x>Home</a></nav><div><h1>Title</h1><p>Short.</p><p>{s}</p></div>", "Title\nShort.\n{s}"),
    ],
)
def test_page_text_of_untidy_pages(page, text):
    assert html.main_text(page.format(s=STORY)) == text.format(s=STORY)


def test_page_text_does_not_depend_on_article_tags(spark, sf001):
    pages = [r.html or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    same = [html.main_text(p) == html.main_text(re.sub(r"(</?)(article|main)\b", r"\1div", p)) for p in pages]
    assert sum(same) >= 0.9 * len(same)


def test_large_ids_stay_exact_beside_documents_without_an_id(spark):
    large = (1 << 53) + 1
    docs = spark.createDataFrame([(None, STORY), (large, STORY)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(large, STORY)], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.find_items(docs, items).collect()} == {(None, large, 0), (large, large, 0)}


def test_personal_data_trees_learn_from_all_proposals(spark):
    """Made-up proposals; the confirmed ones come last by hash."""
    rows = spark.range(30_000).select(F.struct(F.lit("x").alias("span"), F.lit("").alias("before")).alias("p"), F.col("id").alias("row"))
    label = (F.xxhash64("p.span", "p.before", "row") > (1 << 62)).cast("double")
    rows = VectorAssembler(inputCols=["label"], outputCol="features").transform(rows.withColumn("label", label))
    trees, threshold = pii.fit(rows, 0.9)
    assert threshold < 1 and trees.transform(rows).where("prediction <> label").isEmpty()
