"""Round trips, exact recounts and held-out accuracy on small rows."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabspark.llm import counts, decontaminate, language, packing, queries, shards, tokens, toxicity, warc
from tabspark.llm.textbuf import text_bytes
from tabspark.llm.forest import near_duplicate_vectors
from pyspark.sql import functions as F

DOCS = "doc_id long, text string"
ODD = [None, "", " ", "x", "a  b\n c", " lead", "trail ", "don't  stop now   x", "été ça", "7kg 7 kg", "日本語 text", "<|endoftext|>", "a  <|endoftext|><|endoftext|> <|endoftext|>b <|endoftext|> c", "x <|endoftext", "|> y", " <|endoftext|>", "-" * 3000, "y" * 50_000]


def tokenizer(special):
    """The vocabulary's own tokenizer; without ``special``, strings of special tokens are ordinary text."""
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = not special
    return found


@pytest.fixture(scope="module")
def reference():
    return tokenizer(special=False)


def prose(rng, n):
    return "".join(rng.choices("abcdehilnorstu    ,.\n'é", k=n))


@pytest.mark.parametrize("special", [False, True])
def test_encoder_equals_tokenizer(special):
    rng = random.Random(2)
    texts = [t or "" for t in ODD] + [prose(rng, rng.randint(0, 900)) for _ in range(200)]
    column = pa.array(texts)
    data, offsets = text_bytes(column)
    encoder = tokens.Encoder(os.environ["TOKENIZER_DIR"], special=special)
    ids, first = encoder.encode(data, offsets)
    expected = [e.ids for e in tokenizer(special).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected
    assert encoder.counts(data, offsets).tolist() == [len(e) for e in expected]


def test_packing_places_every_id_once(spark):
    reference = tokenizer(special=True)
    texts = [*ODD, *[prose(random.Random(i), 700) for i in range(40)]]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], DOCS + ", begin int")
    pieces = packing.pack_documents(df, length=64).collect()
    ids = {i: reference.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for i, expected in ids.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == expected
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(p.ids) // 4 and p.doc_tokens == len(expected) for p in own)
    filled = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [at for at, _ in filled] == np.cumsum([0, *[n for _, n in filled]])[:-1].tolist()
    assert packing.pack_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_hilbert_neighbours_touch():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(cells, levels=3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_token_counts_follow_edits(spark, reference):
    rng = random.Random(4)
    rows = list(enumerate([*ODD, *[prose(rng, rng.randint(0, 4000)) for _ in range(40)]]))
    edits = [(i, turn, rng.randint(0, 4000), rng.choice([0, 3, 900]), rng.choice(["", " ", "x", prose(rng, 60)])) for i, _ in rows for turn in range(4) if i % 5]
    expected = {i: t or "" for i, t in rows}
    for i, _, at, gone, new in edits:
        text = expected[i]
        at = min(at, len(text))
        expected[i] = text[:at] + new + text[at + gone:]
    docs = spark.createDataFrame(rows, DOCS)
    before = {r.doc_id: r.n_tokens for r in counts.count_tokens(docs).collect()}
    assert before == {i: len(reference.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    edited = counts.apply_edits(counts.count_tokens(docs), spark.createDataFrame(edits, "doc_id long, turn int, position int, removed int, inserted string"))
    got = {r.doc_id: (r.text or "", r.n_tokens) for r in edited.collect()}
    assert got == {i: (t, len(reference.encode(t, add_special_tokens=False).ids)) for i, t in expected.items()}


def test_edits_outside_the_text_are_skipped(spark):
    """Made-up drafts; an edit is judged by the text that earlier ones left."""
    drafts = spark.createDataFrame([(1, "to day"), (2, None), (3, "<|endoftext|>"), (4, "same")], DOCS)
    edits = [(1, 1, 2, 1, None), (1, 2, 5, 1, "!"), (1, 3, -1, 0, "x"), (1, 4, 0, 6, ""), (2, 5, 0, 0, "new text"), (3, 6, 13, 0, "\U0001f600"), (9, 7, 0, 0, "x")]
    edits = spark.createDataFrame(edits, "doc_id long, turn int, position int, removed int, inserted string")
    got = {r.doc_id: (r.text, r.n_applied) for r in counts.apply_edits(counts.count_tokens(drafts), edits, clip=False).collect()}
    assert got == {1: ("today", 1), 2: ("new text", 1), 3: ("<|endoftext|>\U0001f600", 1), 4: ("same", 0)}


def test_drafts_are_counted_anew(spark, reference):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.draft_id: r.text or "" for r in spark.read.parquet(f"{folder}/drafts.parquet").collect()}
    before, applied = dict(texts), dict.fromkeys(texts, 0)
    for e in sorted(spark.read.parquet(f"{folder}/draft_edits.parquet").collect(), key=lambda e: e.edit_id):
        text = texts.get(e.draft_id)
        if text is not None and min(e.place, e.removed) >= 0 and e.place + e.removed <= len(text):
            texts[e.draft_id] = text[:e.place] + (e.inserted or "") + text[e.place + e.removed:]
            applied[e.draft_id] += 1
    expected = {(i, applied[i], *(len(reference.encode(t[i], add_special_tokens=False).ids) for t in (before, texts))) for i in texts}
    assert {tuple(r) for r in queries.recounted_drafts(spark, folder).collect()} == expected


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (4, "v", "a\r\n\r\nWARC/1.1\r\n"), (None, "w", "<p>é</p>"), (6, "z", "z" * 100_000)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, block string"), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None), 6: ("response", None)}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert got[page_id].payload_bytes == len(body) and base64.b32decode(got[page_id].payload_digest) == hashlib.sha1(body).digest()
        assert got[page_id].payload is None or bytes(got[page_id].payload) == body


def test_long_pages_do_not_share_large_files(spark, tmp_path, monkeypatch):
    """Made-up pages, most of them short, with files limited to 20,000 bytes."""
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    monkeypatch.setattr(warc, "PAGES_PER_FILE", 10)
    pages = [(i, f"u{i}", str(i) * (4000 if i % 7 == 0 else 5)) for i in range(10, 110)]
    path = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(path))
    assert {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, str(path)).collect()} == {i: html for i, _, html in pages}
    sizes = sorted(f.stat().st_size for f in path.glob("part-*"))
    assert sizes[-1] < 26_000 and len(sizes) < 25


def test_shards_have_near_equal_bytes(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["hot", "b", None]), "x" * rng.choice([0, 50, 400])) for i in range(3000)] + [(7, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    axes = {"source": F.pmod(F.xxhash64("source"), F.lit(101)), "length": F.length("text")}
    got = shards.kd_shards(df, axes, 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3001 and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 416
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert shards.kd_shards(df.limit(0), axes, 3).count() == 0


def test_leaks_with_other_numbers_and_names(spark):
    """Made-up questions: copied, with other values, with values that do not map one to one, and unrelated text."""
    item = "A farmer named Anna sells 12 kg of apples to Boris and then Anna buys 7 boxes while Boris keeps 12 apples at home today"
    other = item.replace("Anna", "Clara").replace("Boris", "Denis").replace("12", "31").replace("7", "9")
    mixed = "A farmer named Anna sells 12 kg of apples to Boris and then Clara buys 7 boxes while Denis keeps 55 apples at home today"
    docs = [(1, f"Before. {item}. After"), (2, f"Before. {other}"), (3, mixed), (4, "Nothing to see here at all today"), (5, None), (6, "")]
    found = {r.doc_id: r for r in decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string")).collect()}
    assert set(found) == {1, 2}
    assert found[1].changed_values == 0 and found[2].changed_values == 4


def test_leaks_beside_text_of_the_same_form(spark):
    """A made-up question copied word for word, in texts that use its phrases for other names."""
    item = "The train from Paris to Lyon leaves at 9 and arrives at 12"
    other = "We took the train from Berlin to Hamburg again. "
    docs = [(1, other * 3 + item), (2, f"{item}. " + other * 500), (3, other * 500)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 9, 1.0, 0), (2, 9, 1.0, 0)]


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    """Made-up questions; lists of names and short statements are not copies of them."""
    apples = "Tom has 8 apples. Anna has 5 apples. Boris has 3 apples more than Anna. How many apples do they have together?"
    other = apples.replace("Tom", "Clara").replace("Anna", "Denis").replace("Boris", "Eva")
    items = [(1, apples), (2, "Who wrote Hamlet?"), (3, "Capital of France? A. Paris B. London C. Rome D. Berlin"), (4, "Stop. Go. Wait. Run. Jump. Sit."),
             (5, "When does the last bus leave? It leaves at noon.")]
    docs = [(1, "Maths today. " + other), (2, "when does the last bus leave? it leaves at noon."), (3, "Clara wrote Denis. Bank of Madrid. Eva Tom Anna Boris Vienna Oslo Bern Riga Kyiv Minsk")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0, 3), (2, 5, 1.0, 0)]


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 16)).repeat(30, axis=0) + rng.normal(size=(1200, 16)) * 0.25
    points[50] = points[49]
    labels = rng.integers(0, 3, 1200)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [float("nan")] * 16, 1), (5003, points[0].tolist(), None), (5004, [1.0], 1), (5005, [], 1)]
    df = spark.createDataFrame([(i, p.tolist(), int(k)) for i, (p, k) in enumerate(zip(points, labels))] + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    links = near.sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(1200)) >= 0.99 * links.sum() and all(got[i].n_links <= links[i] for i in range(1200))
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0, 0.0], 1), (6, [2.0, 0.0, 0.1], 1), (7, [1.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 2, 4, True), (5, 2, 4, False), (6, 2, 4, False), (7, 0, 7, True)]


def test_models_on_held_out_texts(spark):
    """Made-up languages and insults."""
    rng = random.Random(8)
    syllables = {"aa": ["ba", "ko", "li"], "bb": ["zu", "ker", "tt"]}
    rows = []
    for i in range(600):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(5, 120))]
        toxic = int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grubwit", "snarfle", "blotface"]))
        rows.append((i, " ".join(words), lang, toxic))
    docs = spark.createDataFrame(rows, DOCS + ", lang string, toxic int")
    extra = spark.createDataFrame([(9000, None, None, None), (9001, "", None, None), (9002, "123 !", None, None)], docs.schema)
    found = {r.doc_id: r for r in language.predicted_languages(docs.union(extra)).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows if found[i].held_out]) > 0.95
    assert [found[i].lang_pred for i in (9000, 9001, 9002)] == ["und"] * 3
    scored = {r.doc_id: r for r in toxicity.toxic_documents(docs.union(extra).drop("toxic"), docs.select("doc_id", "toxic")).collect()}
    assert np.mean([scored[i].predicted == toxic for i, _, _, toxic in rows if scored[i].held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.values()) and len(scored) == 603
    assert language.predicted_languages(docs.limit(0)).collect() == []
    assert toxicity.toxic_documents(docs.drop("toxic").limit(0), docs.select("doc_id", "toxic")).collect() == []
