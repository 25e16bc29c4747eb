"""Corpus operators against brute-force versions and exact round trips, on small rows built here.

All texts, pages and numbers below are made up for the tests.
"""

from __future__ import annotations

import io
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from codeframe.llm import chunks, components, mixing, packing, pii, quality, secrets, sharding, simhash, vectors, warc
from codeframe.llm.spans import find_spans
from codeframe.llm.tables import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "one two three four, five six seven eight nine ten eleven twelve. "
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, extra=""):
    """Documents with ids from 0; ``extra`` adds a column whose name an operator might use itself."""
    rows = [(i, t, None, None if i % 5 == 4 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    return df.selectExpr("*", f"1 as {extra}") if extra else df


def test_components_match_union_find(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 200, (120, 2))] + [(i, i + 1) for i in range(300, 340)] + [(7, 7)]
    parent = {x: x for pair in links for x in pair}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = {x: root(x) for pair in links if pair[0] != pair[1] for x in pair}
    assert {r["id"]: r["component"] for r in found} == want


def test_shards_are_even_and_keep_links_together(spark):
    nodes = materialize(spark.range(100), "nodes")
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40, 2)] + [(1, 1), (5, 999)], "src long, dst long")
    placed = {r["id"]: r["shard"] for r in sharding.propagate(nodes, links, 7).collect()}
    sizes = [list(placed.values()).count(s) for s in range(7)]
    assert len(placed) == 100 and max(sizes) - min(sizes) <= 1
    assert sum(placed[i] != placed[i + 1] for i in range(0, 40, 2)) == 0


def test_shards_of_one_large_group_stay_even(spark):
    nodes = materialize(spark.range(50), "nodes")
    links = spark.createDataFrame([(0, i) for i in range(1, 50)], "src long, dst long")
    placed = [r["shard"] for r in sharding.propagate(nodes, links, 4).collect()]
    assert sorted(placed.count(s) for s in range(4)) == [12, 12, 13, 13]


def test_fingerprint_matches_its_definition():
    for text in ("", "  \n", "One", "a b c d E", "héé wörld\tx y z z z " * 9):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % (1 << 64) == want


@pytest.mark.parametrize("long_posting", [2, 64])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, long_posting):
    rng = np.random.default_rng(3)
    seeds = rng.integers(-(1 << 63), (1 << 63) - 1, 25, dtype=np.int64)
    bits = {int(s ^ (np.int64(1) << np.int64(a)) ^ (np.int64(1) << np.int64(b))) for s in seeds for a, b in rng.integers(0, 64, (12, 2))}
    bits = sorted(bits)

    def groups(pairs):
        parent = {b: b for b in bits}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        return {b: root(b) for b in bits}

    near = [(a, b) for a in bits for b in bits if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 2]
    table = materialize(spark.createDataFrame([(b,) for b in bits], "bits long"), "bits")
    found = simhash.fingerprint_links(table, 2, long_posting).collect()
    assert all(bin((r["a"] ^ r["b"]) % (1 << 64)).count("1") <= 2 for r in found)
    assert groups([(r["a"], r["b"]) for r in found]) == groups(near)


def test_near_duplicates_of_null_and_equal_texts(spark):
    found = simhash.near_duplicates(docs(spark, [None, "", PROSE, PROSE, "other words here now"], "bits")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_word_lookup_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    plain, words = Tokenizer.from_str(definition), packing.WordTokens(definition)
    for text in ("", "Hello, World's  end\x0bx\x0cy", "a b c\x1cd\x85e", "ÀÉ 123 !!\t\n", "x<|endoftext|>y " * 3,
                 "it's A.B., c!!, 5. é. <|ENDOFTEXT|> W.", "a., b,. c,\n", "I'M, we'LL. x's, 1,2. ,.", "É é ΑΣ Σ"):
        ids = np.frombuffer(words.ids(text.encode()), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_word_lookup_forgets_words_without_changing_ids(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    plain = packing._tokenizer(packing.tokenizer_definition())
    words = packing.WordTokens(packing.tokenizer_definition())
    words.known = packing.WordIds(plain)
    text = "one two, three. four five, one " + "long" * 100 + ", two " + "x" * 5000
    ids = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert words.ids(text.encode()) == ids
    assert len(words.known) <= 3 and all(len(w) <= packing.CACHED_WORD_BYTES for w in words.known)


def test_packing_places_every_token_once(spark):
    texts = [None, "", "word " * 5_000, *[PROSE * (i % 40) for i in range(200)]]
    rows = packing.pack(materialize(packing.token_pieces(docs(spark, texts, "start"), packing.tokenizer_definition()), "p")).collect()
    windows, documents = {}, {}
    for r in rows:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
    for pieces in windows.values():
        ends = [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces) + 1)]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= packing.WINDOW
    for pieces in documents.values():
        assert sum(n for _, n, _ in pieces) == pieces[0][2]
    assert len(documents) == len(texts)
    empty = next(r for r in rows if r["doc_id"] == 0)
    assert empty["ids_crc32"] == zlib.crc32(np.array([2], "<u4").tobytes())


def test_packing_keeps_the_stored_order(spark):
    rng = np.random.default_rng(6)
    texts = {i: PROSE * int(n) for i, n in enumerate(rng.integers(5, 60, 300))}
    rows = [(i, texts[i]) for _ in range(2) for i in rng.permutation(300).tolist()]
    stored = materialize(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "mixed")
    packed = [r.asDict() for r in corpus_pipeline.pack_windows(spark, stored, "").collect()]
    assert list(packed[0]) == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert sorted(r["doc_id"] for r in packed if r["start"] == 0) == sorted(i for i, _ in rows)
    windows = [(r["doc_id"], r["sequence_id"]) for r in packed if r["start"] == 0]
    assert len(windows) - len(set(windows)) <= 15


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "WARC/1.1\r\n\r\n0\r\n\r\n"),
             (5, "u", "long é" * 30_000), (6, "u", "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for i, _, html in pages:
        r = got[f"urn:page:{i}"]
        first = {3: 2, 6: 1}.get(i)
        assert r["refers_to"] == (f"urn:page:{first}" if first else None)
        assert first or bytes(r["payload"]) == (html or "").encode()


def test_broken_chunks_are_noticed():
    whole = warc.chunked(b"abc" * 3_000)
    assert warc.unchunked(whole) == b"abc" * 3_000
    assert warc.unchunked(whole[:-9]) is None and warc.unchunked(b"zz\r\nabc") is None
    records = warc.page_records(1, None, b"x" * 70_000, None, "2020-01-01T00:00:00Z")
    stream = io.BytesIO(b"".join(r + b"\r\n\r\n" for r in records))
    assert [r[5] for r in warc.parse_records(stream)] == [1, 2, 3]


@pytest.mark.parametrize("cell_rows", [20, 2_000])
def test_vector_links_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(5)
    base = np.repeat(rng.normal(size=(30, 16)), 10, axis=0)
    x = base + rng.normal(size=base.shape) * 0.08
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, 1 + i % 3, v.tolist()) for i, v in enumerate(x)]
    table = materialize(spark.createDataFrame(rows, "id long, copies long, embedding array<double>"), "v")
    close = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    want = close @ np.array([c for _, c, _ in rows])
    parts = vectors.count_links(table, cell_rows=cell_rows).collect()
    got = np.zeros(len(x), int)
    for r in parts:
        got[r["id"]] += r["n"]
        assert r["id"] // 10 == r["root"] // 10
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()


@pytest.mark.parametrize("cell_rows", [300, 2_000])
def test_links_of_one_large_group_are_counted_without_listing_them(spark, cell_rows):
    rng = np.random.default_rng(6)
    x = rng.normal(size=24) + rng.normal(size=(1_500, 24)) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = materialize(spark.createDataFrame(rows, "id long, embedding array<float>").selectExpr("id", "1L copies", "embedding"), "v")
    parts = materialize(vectors.count_links(table, cell_rows=cell_rows), "parts")
    assert {r[0] for r in parts.groupBy("id").agg({"n": "sum"}).select("sum(n)").distinct().collect()} == {1_499}
    assert parts.count() < 100 * len(x)
    groups = components.connected_components(parts, "id", "root")
    assert groups.where("component = 0").count() == len(x)


def test_cells_get_finer_as_the_table_grows():
    rng = np.random.default_rng(8)

    def met(n):
        units = rng.normal(size=(n, 32))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        tables, scale = vectors.settings(n)
        at, total = vectors.cells(units, tables, scale), 0
        for t in range(tables):
            own, counts = np.unique(at[:, t, 0], return_counts=True)
            place = np.minimum(np.searchsorted(own, at[:, t]), len(own) - 1)
            total += (counts[place] * (own[place] == at[:, t])).sum() - n
        return total / n

    assert met(100_000) < 2 * met(10_000) + 1


def test_odd_vectors_are_alone_and_copies_count(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0])]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {
        1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (0, 8)}


def test_inserted_text_does_not_hide_a_passage(spark):
    rng = np.random.default_rng(9)

    def prose(n):
        return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 9))) for _ in range(n))

    passage = prose(60)
    texts = [f"{prose(40)} {passage} {prose(30)}", f"{prose(13)} {passage}", prose(300), None, ""]
    found = chunks.repeated_passages(docs(spark, texts, "digest")).collect()
    assert {r["doc_id"]: r["first_doc_id"] for r in found} == {0: 0, 1: 0}
    for r in found:
        assert texts[r["doc_id"]].encode()[r["start"]:r["finish"]].decode().strip() in passage


def test_one_copy_of_every_shared_chunk_stays(spark):
    rng = np.random.default_rng(4)

    def prose(n):
        return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 9))) for _ in range(n)) + " "

    opening, article = prose(80), prose(200)
    texts = [opening + prose(50), opening + article, opening + article, prose(60) + article + prose(30) + article]
    left = [t.encode() for t in texts]
    for r in sorted(chunks.repeated_passages(docs(spark, texts)).collect(), key=lambda r: -r["start"]):
        if not r["kept"]:
            text = left[r["doc_id"]]
            left[r["doc_id"]] = text[:r["start"]] + text[r["finish"]:]
    rest = b"|".join(left).decode()
    for passage in (opening, article):
        counts = [rest.count(w) for w in passage.split()[20:-20] if len(w) > 6]
        assert set(counts) == {1}


def test_gear_hash_matches_the_rolling_rule():
    data = np.frombuffer(bytes(range(256)) * 2, np.uint8)
    h, want = 0, []
    for b in data:
        h = (2 * h + int(chunks.GEAR[b])) % (1 << 16)
        want.append(h)
    assert chunks.gear_hashes(data).tolist() == want


def test_quality_measures(spark):
    texts = [None, "", "short", PROSE * 2, PROSE + "\n" + PROSE, "A!! B!! C!! D!! E!! F!! G!! H!! I!! J!! K!!",
             PROSE + "\nhome | news | shop | help | \n", "x " * 20_000]
    rows = {r["doc_id"]: r["judged"] for r in quality.judge(docs(spark, texts, "words")).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        many = {g for g in grams if grams.count(g) > 1} if len(grams) < 1_000 else set(grams)
        covered = {j for k, g in enumerate(grams) if g in many for j in range(k, k + 5)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), len(covered))
    assert not any(rows[i]["kept"] for i in (0, 1, 2, 3, 4, 5, 7))
    assert rows[6]["kept"] and rows[6]["clean_text"] == PROSE + "\n" and rows[4]["n_dup_lines"] == 1


def test_running_text_may_mention_a_boilerplate_phrase(spark):
    texts = [PROSE + "The court read the privacy policy and the terms of use aloud, and then went on. " + "It was late, as ever. " * 3,
             PROSE + "\nMade by Us. All rights reserved.", PROSE + "\nPrivacy Policy, Terms of Use"]
    clean = {r["doc_id"]: r["judged"]["clean_text"] for r in quality.judge(docs(spark, texts)).collect()}
    assert clean == {0: texts[0], 1: PROSE, 2: PROSE}


def test_mixing_reads_all_and_respects_the_limit(spark):
    rows = [(i, "big" if i < 300 else None if i < 320 else "small", 10 if i else 0) for i in range(340)]
    table = materialize(spark.createDataFrame(rows, "doc_id long, source string, tokens long"), "mix")
    plan = mixing.mix(table, max_repeats=2.0, block_tokens=500).collect()
    read = [r["doc_id"] for r in plan]
    assert set(read) == set(range(340)) and max(map(read.count, set(read))) <= 2
    assert sum(i >= 320 for i in read) >= 39
    for b in {r["block"] for r in plan}:
        places = sorted(r["position"] for r in plan if r["block"] == b)
        assert places == list(range(len(places)))


def test_personal_data_positions_and_redaction(spark):
    texts = [None, "é a@b.com_x@y.org, 1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (202) 555-0101 now", "a" * 50_000 + "1" * 50_000]
    found = {r["doc_id"]: r for r in pii.personal_spans(docs(spark, texts, "base")).collect()}
    listed = {i: [(s["kind"], texts[i][s["start"]:s["finish"]]) for s in r["base"]] for i, r in found.items()}
    assert listed == {0: [], 1: [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
                      2: [("card", "4111 1111 1111 1111")], 3: [("phone", "+1 (202) 555-0101")], 4: []}
    spans = F.expr("array(struct(2L as start, 4L as finish, 'ip' as kind), struct(3L as start, 5L as finish, 'x' as kind))")
    assert spark.range(1).select(pii.redact(F.lit("abcdefg"), spans)).first()[0] == "ab[ip]fg"


def test_texts_with_very_many_addresses(spark):
    """Time grows with the matches, not with their square."""
    text = " ".join(f"é{i} a{i}@b.org," for i in range(50_000))
    rows = materialize(spark.createDataFrame([(text,), ("none",), (None,)], "text string"), "addresses")
    found = materialize(rows.select("text", find_spans(F.col("text"), pii.EMAIL).alias("spans")), "addresses")
    want = [(m.start(), m.end(), m.group()) for m in re.finditer(r"a[0-9]+@b\.org", text)]
    got = {r["text"]: r["spans"] for r in found.collect()}
    assert [(s["start"], s["finish"], s["value"]) for s in got[text]] == want
    assert got["none"] == [] and got[None] is None
    named = F.transform("spans", lambda s: s.withField("kind", F.lit("email")))
    clean = {r["text"]: r["clean"] for r in found.select("text", pii.redact(F.col("text"), named).alias("clean")).collect()}
    assert clean[text] == re.sub(r"a[0-9]+@b\.org", "[email]", text) and clean["none"] == "none"


def test_rare_kinds_of_personal_data_get_a_threshold(spark):
    numbers = """select id as doc_id, id % 2 = 0 as known, 'number' as kind, 5 as rank,
                 concat(if(id % 2 = 0, '+', ''), 5550000000 + id) as value from range(20000)"""
    handles = """select id as doc_id, id % 100 > 0 as known, 'handle' as kind, 4 as rank,
                 concat('user', 1000 + id, '@site.org') as value from range(20000, 20200)"""
    spans = spark.sql(f"{numbers} union all {handles}").selectExpr(
        "doc_id", "known", "0L as start", "rank", "20L as finish", "kind", "value", "'by ' as left", "' on' as right")
    chosen = pii.select_proposals(materialize(spans, "proposals"), train_rows=40).collect()
    assert {(r["doc_id"], r["kind"]) for r in chosen} == {(20_000, "handle"), (20_100, "handle")}


def test_names_are_not_part_of_secret_candidates(spark):
    key = "0a1b2c3d4e" * 4  # made up
    texts = [f"token={key} x", f"API_KEY={key}==", f"see /a?token={key}&b=1", f"SERVICE_ACCESS_TOKEN_2={key}"]
    found = secrets.scan(docs(spark, texts), None).collect()
    assert [sorted(texts[r["doc_id"]][r["start"]:r["finish"]] for r in found if r["doc_id"] == i) for i in range(4)] == [
        [key], [key + "=="], [key], [key, "SERVICE_ACCESS_TOKEN_2"]]


def test_secret_filter_learns_from_labelled_findings(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        value = "".join("0123456789abcdef"[c] for c in rng.integers(0, 16, 40))
        rows.append((value, 'token = "', '"', None, True) if i % 2 else (value, "commit ", " ", "docs", False))
    findings = spark.createDataFrame(rows, "value string, left string, right string, path string, is_secret boolean")
    model = secrets.train_filter(findings.limit(300))
    texts = [f'x token = "{"0a1b2c3d4e" * 4}" y', f'in commit {"0a1b2c3d4e" * 4} we', None, "plain words"]
    got = secrets.scan(docs(spark, texts, "probability2"), model).collect()
    assert {r["doc_id"]: r["is_secret"] for r in got} == {0: True, 1: False}
    assert secrets.train_filter(findings.where("is_secret")) is None


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert chunks.repeated_passages(none).count() == 0
    assert pii.personal_spans(none).count() == 0
    assert mixing.mix(materialize(none.selectExpr("doc_id", "source", "n_chars tokens"), "none")).count() == 0
    assert packing.pack(materialize(packing.token_pieces(none, packing.tokenizer_definition()), "none")).count() == 0
    assert sharding.propagate(none.selectExpr("doc_id id"), none.selectExpr("doc_id src", "doc_id dst")).count() == 0


def test_odd_documents_get_a_row_each(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{base}/documents.parquet").count()
    assert quality.quality_report(spark, base).count() == n
    assert sharding.shard_documents(spark, base).count() == n
