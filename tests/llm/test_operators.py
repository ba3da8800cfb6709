"""Corpus operators on small tables with odd rows, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import bpe, main_text, packing, passages, sharding, simhash, toxicity, vectors, warc
from quayside.llm.components import connected_components
from tests.conftest import data_dir

DOCS = "doc_id long, text string, fingerprint string, component_id long, n_words string, key string, shard string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, copies, near copies, shared passages and odd ones."""
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 6)))
    out = [" ".join(word() for _ in range(r.randint(1, 200))) for _ in range(60)]
    shared = " ".join(word() for _ in range(50))
    out += [out[0], out[0], out[1].upper(), out[2] + " more", f"{out[3]}\n{shared} {out[4]}", f"{shared}\t{out[5]}"]
    out += [None, None, "", " \n", "the of", "x", "\x1c é É", "a " * 120, "<|endoftext|> it's 12 ½", "w" * 3000, (out[7] + " ") * 30]
    return out


@pytest.fixture()
def docs(spark, texts):
    rows = [(i * 3 + (1 << 60), t, "f", 1, "n", "k", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return (text or "").encode().split()


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_reach_the_smallest_node(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(r.randint(200, 400), r.randint(200, 400)) for _ in range(90)]
    links += [(7, None), (None, None), (8, 8)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    real = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert got == roots({n for link in real for n in link}, real)


def test_simhash_links_all_close_fingerprints(docs, texts, none):
    def slow(text):
        w = words((text or "").encode().lower().decode())
        shingles = [b" ".join(w[i : i + 4]) for i in range(len(w) - 3)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {i * 3 + (1 << 60): slow(t) for i, t in enumerate(texts)}
    near = [(a, b) for a in want for b in want if a < b and (want[a] ^ want[b]).bit_count() <= 4]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == want
    assert {i: r["component_id"] for i, r in got.items()} == roots(want, near)
    assert simhash.near_duplicates(none).count() == 0


def test_close_fingerprints_in_dense_groups_are_linked(spark):
    r = random.Random(2)
    centres = [r.getrandbits(64) for _ in range(20)]
    bits = {c ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))) for c in centres for _ in range(60)}
    rows = [(simhash._signed(b), i) for i, b in enumerate(sorted(bits))]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "bits long, node long"))
    got = roots(range(len(rows)), [tuple(x) for x in links.collect()])
    near = [(i, j) for b, i in rows for c, j in rows if i < j and ((b ^ c) & (1 << 64) - 1).bit_count() <= 4]
    assert got == roots(range(len(rows)), near)


def test_vectors_link_at_the_least_cosine(spark):
    r = np.random.default_rng(3)
    base = r.standard_normal((30, 16))
    near = [b + r.standard_normal(16) * s for b in base for s in (0.02, 0.1, 0.2)]
    vecs = [(i, v.tolist(), i % 2) for i, v in enumerate([*base, *near, base[0], 2 * base[1]])]
    vecs += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [None] * 16, 0), (904, [float("nan")] * 16, 0), (905, base[0].tolist(), None)]
    df = spark.createDataFrame(vecs, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS node", "'x' AS side")
    got = {x["vec_id"]: x for x in vectors.near_duplicate_vectors(df).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in vecs if i < 900]
    links = [(i, j) for i, a, k in good for j, b, l in good if i < j and k == l and a @ b >= 0.98]
    degree = Counter(n for link in links for n in link)
    want = roots([v[0] for v in vecs], links)
    assert {i: (x["n_links"], x["component_id"], x["kept"]) for i, x in got.items()} == {i: (degree[i], c, c == i) for i, c in want.items()}
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "<p>é & more</p>" * 20
    pages = [(5, "http://a/?q=1 2\r\nX: y", long), (3, None, long), (9, "u", ""), (8, "u", "short"), (7, "u", "short"), (1 << 60, "u", long), (11, "u", "z" * 9_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "encode(html, 'UTF-8') AS payload", "'x' AS refers_to", "'y' AS digest")
    archives = warc.write_archives(warc.mark_revisits(df), str(tmp_path))
    got = {r["page_id"]: r for r in warc.read_archives(archives, payloads=True).collect()}
    for page, _, html in pages:
        first = 3 if html == long else page
        r = got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == page else ("revisit", first))
        assert r["payload"] == (html.encode() if first == page else None)
    assert warc.read_archives(warc.write_archives(warc.mark_revisits(df.limit(0)), str(tmp_path))).count() == 0


@pytest.mark.parametrize(("largest", "size"), [(500, 35), (1, 35), (500, 150), (1, 150), (500, 3)])
def test_repeated_windows_go_and_nothing_else(docs, texts, none, monkeypatch, largest, size):
    monkeypatch.setattr(passages, "LARGEST_SHARD", largest)
    windows = Counter(tuple(w[i : i + size]) for w in map(words, texts) for i in range(len(w) - size + 1))
    got = {r["doc_id"]: r for r in passages.remove_repeats(docs, size).collect()}
    for n, text in enumerate(texts):
        w = words(text)
        gone = {i + k for i in range(len(w) - size + 1) if windows[tuple(w[i : i + size])] > 1 for k in range(size)}
        r = got[n * 3 + (1 << 60)]
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert r["text"] == b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
    assert passages.remove_repeats(none).count() == 0


def test_encoding_equals_the_tokenizers_library(docs, texts, none):
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        r = got[n * 3 + (1 << 60)]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["text"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(none, path).count() == 0


def test_sequences_are_full_and_hold_every_token_once(docs, none):
    path = bpe.default_tokenizer()
    whole = {r["doc_id"]: r["ids"] + b"\2\0\0\0" for r in bpe.encode(docs, path).collect()}
    pieces = packing.pack_texts(docs, path, capacity=256).collect()
    for doc, ids in whole.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in own) == ids and {p["doc_tokens"] for p in own} == {len(ids) // 4}
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += len(p["ids"]) // 4
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack_texts(none, path).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet")
    trees = main_text.train(pages)
    body = "The bridge is to be repaired before winter, when traffic is heavy, the town said. " * 3
    page = f"""<body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1>
        <p>{body}<p>Two<br>lines<script>x("<p>")</script></p><div class=comments><p>{body}</p></div></article><footer>(c)</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "no markup"), (5, "<" * 50)]
    df = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url", "'t' AS text")
    got = {r["page_id"]: r["text"] for r in main_text.main_text(df, trees).collect()}
    assert got[1] == f"A & B\n{body.strip()}\nTwo lines" and got[2] == got[3] == ""
    assert main_text.main_text(df.limit(0)).count() == 0


def test_articles_are_found_in_varied_pages(spark):
    """Made-up pages: unclosed elements, other tags, names in the markup that mislead, no article mark."""
    trees = main_text.train(spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet"))
    r = random.Random(12)
    sentence = lambda: " ".join("".join(r.choices("aeinorst", k=r.randint(2, 8))) for _ in range(r.randint(8, 20))).capitalize() + "."
    heads = ("<html><head><title>T</title></head><body>", "<title>T</title>", "<head><meta charset=utf-8><title>T</title><body>", "<head><title>T</title><style>p{}</style>")
    links = "".join(f"<li><a href=/{i}>Part {i}</a></li>" for i in range(6))
    before = (f"<nav><ul>{links}</ul></nav>", "<header><button>Menu</header>", "<div class=ad>Buy now.</div>", "<noscript><p>Turn it on.</p></noscript>", "<div><select><option>A<option>B</div>")
    want, rows = {}, []
    for i in range(120):
        blocks = [" ".join(sentence() for _ in range(r.randint(2, 6))) for _ in range(r.randint(3, 8))]
        if i % 4:
            tag, named = r.choice(["article", "main"]), r.choice(["", " class=search-result", " class=post"])
        else:
            tag, named = "div", ""
        body = "".join(f"<p{named if tag != 'div' else ''}>{b}</p>" if r.random() < 0.7 else f"<p>{b}" for b in blocks)
        page = r.choice(heads) + "".join(r.sample(before, 2)) + f"<{tag}>{body}</{tag}><footer>&copy; all</footer>"
        rows.append((i, page))
        want[i] = "\n".join(blocks)
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url")
    got = {x["page_id"]: x["text"] for x in main_text.main_text(pages, trees).collect()}
    assert [i for i in want if i % 4 and got[i] != want[i]] == []
    assert sum(got[i] == want[i] for i in want if i % 4 == 0) >= 24  # of 30 that mark no article


def test_shards_are_even_and_keep_copies_together(docs, texts, none):
    df = docs.selectExpr("doc_id", "text AS key", "fingerprint AS want", "'b' AS bucket")
    got = {r["doc_id"]: r for r in sharding.balanced_shards(df, 4).collect()}
    slots = [sorted(r["slot"] for r in got.values() if r["shard"] == s) for s in range(4)]
    assert all(s == [*range(len(s))] for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    copies = {r["shard"] for i, r in got.items() if texts[(i - (1 << 60)) // 3] == texts[0]}
    assert len(copies) == 1 and sharding.balanced_shards(none.select("doc_id", "key")).count() == 0


def test_equal_texts_are_split_at_borders_only(spark, monkeypatch):
    """Made-up keys: groups of two and of ten, single rows and one key that fills more than a shard."""
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 3000)
    keys = [i for i in range(5000) for _ in range(2 if i % 2 else 10)] + [*range(10_000, 13_000)] + [-1] * 9000
    df = spark.createDataFrame([(i, str(k)) for i, k in enumerate(keys)], "doc_id long, key string")
    got = sharding.balanced_shards(df, 8).collect()
    sizes, shards_of = Counter(r["shard"] for r in got), {}
    for r in got:
        shards_of.setdefault(keys[r["doc_id"]], set()).add(r["shard"])
    assert len(got) == len(keys) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(len(s) > 1 for s in shards_of.values()) <= 7 and len(shards_of[-1]) > 1
    for shard in range(8):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == [*range(sizes[shard])]


def test_rows_with_repeated_or_missing_ids_have_places_of_their_own(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, "")] * 3
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.sharded_documents(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _ in rows)
    assert len({(r["shard"], r["slot"]) for r in got}) == len(rows)


def test_terms_are_found_within_one_edit():
    finder = toxicity.TermFinder(["idiot", "scum", "clown"])
    for word, hit in {"idiot": 0, "idot": 1, "idioot": 1, "id1ot": 1, "diot": 1, "scum": 0, "scun": None, "crown": 1, "cow": None, "": None}.items():
        found = finder.find(word)
        assert (found and found[1]) == hit
    assert toxicity.quoted('he said "you idiot" again'.split(), 3) and not toxicity.quoted('"well" you idiot "no"'.split(), 2)


def test_toxicity_on_held_out_texts_and_without_labels(spark, docs, none):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxic_documents(spark, folder).join(labels, "doc_id").where("held_out")
    right = scored.where("predicted = toxic").count() / scored.count()
    clean = scored.where("toxic = 0")
    assert right > 0.97 and clean.where("predicted = 1").count() < 0.01 * clean.count()
    assert {r["predicted"] for r in toxicity.score(docs, labels.limit(0)).collect()} == {0}
    assert toxicity.score(none, labels).count() == 0


def test_pipeline_runs_over_odd_rows(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).where("length > 0").count() > 500


def test_texts_are_stripped_once_when_filtered(docs):
    kept = passages.remove_repeats(docs.select("doc_id", "text"), keep_spacing=True).where("n_removed = 0 OR n_removed < n_words")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [strip") == 1


def test_texts_become_strings_a_few_at_a_time(monkeypatch):
    largest = []
    count_all = toxicity.Scanner._count_all
    monkeypatch.setattr(toxicity.Scanner, "_count_all", lambda self, texts: largest.append(len(texts)) or count_all(self, texts))
    counts = toxicity.Scanner(["idiot"]).count(toxicity.pa.array(["you idiot", "", "fine"] * 200))  # made up for the test
    assert counts[0][0] > 0 == counts[1][0] == counts[2][0] and len(counts) == 600
    assert max(largest) == toxicity.AT_ONCE
