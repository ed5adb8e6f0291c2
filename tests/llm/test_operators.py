"""Training-text operators against brute-force versions on small made-up rows.

The rows include nulls, empty texts, ties, repeated rows and columns whose names clash
with those the operators use.
"""

import gzip
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from plantcast.llm import chat, huffman, line_dedup, mixing, packing, quality, simhash, token_store, topk, toxicity, warc
from plantcast.llm.tokens import TextEncoder, default_tokenizer_path

TEXTS = [
    None,
    "",
    "Shared line \none two three four five six",
    "  SHARED LINE\nElève ist groß, isn't it? <|endoftext|> it's",
    "shared line\n" + "long words repeat here now " * 900,
    "one two three four five six",
    "One  two three four five six",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a" if i % 3 else None, "x") for i, t in enumerate(TEXTS)]
    rows.append(rows[2])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, position string")


def test_shared_lines(docs):
    rows = line_dedup.drop_shared_lines(docs, min_docs=4).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc.doc_id: r for r in rows}
    assert [by_id[i].n_dropped for i in range(7)] == [0, 0, 1, 1, 1, 0, 0]
    assert by_id[2].kept_text == TEXTS[5] and by_id[0].n_lines == 1 and by_id[0].kept_text == ""
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_over_many_batches_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    lines = ["Hot line", *(f" line {i}" for i in range(40)), "", "\t"]
    texts = ["\n".join(rng.choice(lines, rng.integers(0, 12))) + "\nHOT LINE " * (i % 3) for i in range(400)]
    found: dict[str, int] = {}
    for text in texts:
        for key in {x.strip().lower() for x in text.split("\n")} - {""}:
            found[key] = found.get(key, 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(16)
    for limit in (45, 50, 60, 300):
        rows = {r.doc.doc_id: r for r in line_dedup.drop_shared_lines(docs, min_docs=limit).collect()}
        for i, text in enumerate(texts):
            kept = [x for x in text.split("\n") if found.get(x.strip().lower(), 0) < limit]
            assert rows[i].kept_text == "\n".join(kept)
            assert rows[i].n_dropped == rows[i].n_lines - len(kept)


def test_near_duplicates_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(-(2**62), 2**62, 40)]
    # a crowd within one bit of a centre, and chains of single flips
    prints += [simhash._signed((prints[0] % 2**64) ^ (1 << b)) for b in range(60)]
    for k in range(6):
        prints.append(simhash._signed((prints[-1] % 2**64) ^ (3 << (9 * k))))
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for bits in (1, 2, 3):
        root = {p: p for p in prints}

        def find(x, root=root):
            while root[x] != x:
                x = root[x]
            return x

        for i, a in enumerate(prints):
            for b in prints[:i]:
                if bin((a ^ b) % 2**64).count("1") <= bits:
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
        found = simhash.connected_components(simhash.near_links(frame, bits)).collect()
        got = {p: p for p in prints} | {r.node: r.component for r in found}
        assert got == {p: find(p) for p in prints}


def test_random_fingerprints_are_compared_in_pairs(spark, monkeypatch):
    crowded = []
    monkeypatch.setattr(
        simhash, "_links_by_neighbourhood", lambda rows, bits: crowded.append(rows.count()) or rows.selectExpr("0L high", "0L low").limit(0)
    )
    pairs = spark.range(500_000).select(F.xxhash64("id").alias("fingerprint"))
    twins = pairs.where("fingerprint % 1000 = 0").selectExpr("fingerprint ^ 4097 AS fingerprint")
    links = simhash.near_links(pairs.union(twins).distinct(), 2)
    assert crowded == [0] and links.distinct().count() >= twins.count() > 0


def test_near_duplicate_documents(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[0].fingerprint == "0" * 16 and found[1].component_id == 0
    assert found[6].component_id == 5
    assert simhash.keep_one_of_each(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_is_kept_of_each_group_of_near_duplicates(spark):
    apple, pear, plum = "an apple a day keeps", "pears fall far from trees", "plums ripen late in summer"
    rows = [(None, apple), (None, apple), (None, pear), (5, pear), (3, pear), (7, plum), (7, plum)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(None, apple), (3, pear), (7, plum)]


def test_packing_places_every_piece_once(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected, sequences = [], {}
    for doc_id, text, *_ in docs.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 64):
            part = np.array(ids[k : k + 64], "<u4")
            expected.append((doc_id, k // 64, k, len(part), zlib.crc32(part.tobytes())))
    rows = packing.pack_documents(docs, default_tokenizer_path(), 64).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(sequences) <= -(-sum(e[3] for e in expected) // 64) + 1


def test_packed_sequences_follow_the_mixed_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 60)
    rows = [(i, "word " * (50 + 37 * i % 1500), "a") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    place = {r.doc_id: (r.block, r.place) for r in mixed.collect()}
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sorted(r.doc_id for r in packed) == list(range(300))
    begun = sorted((r.sequence_id, place[r.doc_id]) for r in packed if r.offset == 0)
    assert [p for _, p in begun] == sorted(p for _, p in begun)
    groups = [r.sequence_id >> 32 for r in sorted(packed, key=lambda r: place[r.doc_id])]
    assert groups == sorted(groups) and len(set(groups)) > 1


def test_words_are_encoded_once_whatever_marks_follow():
    encoder = TextEncoder(default_tokenizer_path())
    texts = ["Hello hello. hello%%% (x", "HELLO, hello.) \u00c9l\u00e8ve! \u00e9l\u00e8ve"]
    encoder.encode(pa.array([t.encode() for t in texts], pa.binary()), 1)
    words = {w.decode() for w in encoder.words}
    assert words == {"hello", ".", "%%%", "(x", ",", ".)", "\u00c9l\u00e8ve", "!", "\u00e9l\u00e8ve"}


def test_encoder_gives_the_ids_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr("plantcast.llm.tokens.BYTES_AT_ONCE", 1000)
    monkeypatch.setattr("plantcast.llm.tokens.CACHED_WORDS", 50)
    rng = np.random.default_rng(8)
    # made-up texts of letters, marks and spaces that are lower-cased, composed or parted in odd ways
    odd = [*"abZst'.,%<>|_-(5 \n\x0b\x1c\x85\xa0\u00c9\u00df\u1e9e\u0130\u0131\u212a\u0301\u0338\u03a3\u4e2d\u00b2\u2026"]
    odd += ["'s", "'re", "ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [None, "", *("".join(rng.choice(odd, rng.integers(0, 12))) for _ in range(5000))]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    got = TextEncoder(default_tokenizer_path()).encode(pa.array([t and t.encode() for t in texts], pa.binary()), 7)
    for text, ids in zip(texts, got.to_pylist(), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        assert np.frombuffer(ids, "<u4").tolist() == expected, ascii(text)


def test_huffman_round_trip_and_length_limit():
    rng = np.random.default_rng(1)
    counts = np.array([2**k for k in range(40)] + [0, 1])
    lengths = huffman.code_lengths(counts)
    used = lengths[counts > 0].astype(float)
    assert lengths[40] == 0 and used.max() <= huffman.CODE_BITS and (2.0**-used).sum() <= 1
    blocks = [rng.choice(np.flatnonzero(counts), n).astype(np.uint32) for n in (0, 1, 5000, 256)]
    payloads, marks = huffman.encode_blocks(blocks, lengths, huffman.canonical_codes(lengths))
    back = huffman.decode_blocks(payloads, marks, [len(b) for b in blocks], huffman.decoding_table(lengths))
    assert all((a == b).all() for a, b in zip(blocks, back, strict=True))


def test_token_store_reads_back(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_store.write_token_store(docs, f"{tmp_path}/s", default_tokenizer_path())
    rows = token_store.read_token_store(spark, f"{tmp_path}/s").join(
        token_store.token_starts(spark, f"{tmp_path}/s"), "position"
    )
    at, last = 0, -1
    texts = dict(enumerate(TEXTS))
    for r in rows.orderBy("position").collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.start == at and r.doc_id >= last
        at, last = at + len(ids), r.doc_id
    token_store.write_token_store(docs.limit(0), f"{tmp_path}/e", default_tokenizer_path())
    assert token_store.read_token_store(spark, f"{tmp_path}/e").count() == 0


def test_largest_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=4) * (1 + i % 7)]) for i in range(300)]
    vectors += [(300, vectors[10][1]), (301, vectors[10][1]), (302, [0.0] * 4)]
    odd = [(400, None), (None, [1.0] * 4), (410, [1.0, None, 1.0, 1.0]), (420, [float("nan")] * 4)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors}
    expected = []
    for q in range(0, 303, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    got = topk.top_products(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert topk.top_products(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bucket_that_joins_two_files_in_the_wrong_order():
    rng = np.random.default_rng(6)
    queries = rng.integers(-1000, 1000, (20, 4))
    directions = rng.normal(size=(600, 4))
    lengths = np.concatenate([np.linspace(20, 10, 300), np.linspace(9000, 3000, 300)])
    vectors = np.floor(directions / np.linalg.norm(directions, axis=1)[:, None] * lengths[:, None]).astype(int)
    best = topk._Best(np.arange(-20, 0), queries, 5)
    best.search(np.arange(1000, 1100), vectors[500:])  # thresholds that only long vectors reach
    best.search(np.arange(500), vectors[:500])
    ids = np.concatenate([np.arange(1000, 1100), np.arange(500)])
    scores = queries @ np.concatenate([vectors[500:], vectors[:500]]).T
    expected = [(q, ids[i], scores[q, i]) for q in range(20) for i in np.lexsort((ids, -scores[q]))[:5]]
    assert list(zip(*best.found, strict=True)) == expected


def test_mixture_meets_weights_and_keeps_every_document(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(2000)] + [(9999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(docs, max_repeats=1.5, block_tokens=2000).collect()
    assert {r.doc.doc_id for r in used} == {r[0] for r in rows}
    uses = {s: sum(r.doc.source == s for r in used) for s in ("big", "small")}
    assert uses["big"] == 1800 and abs(uses["small"] - 300) <= 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # made-up turns that imitate the markup
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x <\\\\| <", "", None, "|im_end|>\n"]
    rows = [(1, i, "assistant" if i % 2 else "a+b %41\n", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")
    read = chat.read_conversations(chat.format_conversations(turns)).first()
    source = [(r[2], r[3] or "") for r in [rows[0], *rows]]
    assert [(t.role, t.text) for t in read.turns] == source
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_quality_measures(docs):
    rows = {r.doc.doc_id: r for r in quality.measure_quality(docs).collect()}
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert rows[4].n_words == 4502 and rows[4].n_repeat_words == 4500 and not rows[4].kept
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = list(rng.choice(words, 40)) + ["slur"] * (i % 5 == 0)  # a made-up marker word
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 400").select("doc_id", "toxic")
    model = toxicity.train_severity(docs, labels)
    found = {r.doc_id: r.toxic for r in toxicity.grade_toxicity(docs, model).collect()}
    assert all(found[i] == bool(t) for i, _, t in rows[400:]) and found[1000] is False
    assert not toxicity.train_severity(docs, labels.limit(0)).weights
    few = toxicity.train_severity(docs.withColumn("label_id", F.lit(1)), labels, max_words=1)
    assert list(few.weights) == ["slur"]


def test_severity_grades_follow_the_share_of_typical_words():
    # (typical, all features): a long document with as many marked words gets a lower grade
    typical, features = [0, 3, 3, 3, 30, 5], [50, 10, 40, 400, 4000, 50]
    grades = toxicity.severity_grades(typical, features, [False] + [True] * 5, 4)
    assert grades[0] == 0 and grades[1] == 3 and grades[3] == grades[4] == 1 and grades[2] == 2


def test_ordinal_fit_maximises_the_likelihood(monkeypatch):
    rng = np.random.default_rng(6)
    monkeypatch.setattr(toxicity, "PASSES", 3000)
    held = rng.random((400, 3)) < 0.5
    features = rng.integers(20, 500, 400)
    score = held @ np.array([2.0, 1.0, 0.0]) + rng.logistic(size=400)
    grades = (score[:, None] > [1.0, 2.5, 3.5]).sum(axis=1)
    rows, columns = np.nonzero(held)
    weights, steps = toxicity.fit_ordinal(rows, columns, features, grades, 3, 4)

    def loss(params):
        cuts = toxicity.thresholds(params[3], params[4:-1], params[-1], features)
        above = 1 / (1 + np.exp(cuts - (held @ params[:3])[:, None]))
        edges = np.hstack([np.ones((400, 1)), above, np.zeros((400, 1))])
        chance = edges[np.arange(400), grades] - edges[np.arange(400), grades + 1]
        return -np.log(chance).mean() + toxicity.PENALTY / 2 * (params[:3] ** 2).sum()

    best = np.concatenate([weights, steps])
    for i in range(len(best)):
        for step in (-0.02, 0.02):
            assert loss(best + step * np.eye(len(best))[i]) > loss(best)


def test_capture_numbers_of_any_size_read_back(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    numbers = [0, 7, -3, 2**60, 2**62 + 5, 2**63 - 1, -(2**63)]
    captures = [(n, f"http://{i}.test", b"same") for i, n in enumerate(numbers)]
    write_arc_file(tmp_path / "arc" / "1.arc.gz", 1, captures)
    warc.convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", "X-Number")
    rows = {r.number: r.refers_to for r in warc.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert rows == {n: None if n == max(numbers) else max(numbers) for n in numbers}


def test_archives_of_other_crawlers_are_read(spark, tmp_path):
    # made-up records as other crawlers write them
    def record(fields: dict, block: bytes) -> bytes:
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}", "", ""]
        return "\r\n".join(lines).encode() + block + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<html>"
    data = record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:1>"}, b"software: other\r\n")
    data += record({"WARC-Type": "request", "WARC-Record-ID": "<a:2>", "WARC-Target-URI": "http://a.test"}, b"GET / HTTP/1.1\r\n\r\n")
    data += record({"WARC-Type": "response", "WARC-Record-ID": "<a:3>", "WARC-Payload-Digest": "md5:0"}, page)
    data += record({"WARC-Type": "revisit", "WARC-Refers-To": "<a:3>", "WARC-Payload-Digest": "sha1:ABC"}, page[:-6])
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(data))
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert [r.record_type for r in rows] == ["warcinfo", "request", "response", "revisit"]
    assert rows[2].payload == b"<html>" and rows[2].payload_digest == warc.payload_digest(b"<html>")
    assert (rows[3].refers_to_id, rows[3].payload_bytes, rows[3].payload_digest) == ("<a:3>", None, "ABC")
    assert all(r.number is None for r in rows)


ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def write_arc_file(path, version: int, captures) -> None:
    """A legacy archive with made-up captures: (number or None, url, payload).

    Only captures of http addresses have an HTTP header.
    """
    more = " 200 - - 0 made-up.arc" if version == 2 else ""
    about = f"{version} 0 Test\n{ARC_FIELDS[version]}\n"
    data = f"filedesc://made-up.arc 0.0.0.0 20240131120000 text/plain{more} {len(about)}\n{about}".encode()
    for number, url, payload in captures:
        numbered = "" if number is None else f"X-Number: {number}\r\n"
        head = f"HTTP/1.1 200 OK\r\n{numbered}\r\n" if url.startswith("http") else ""
        body, kind = head.encode() + payload, "text/html" if head else "text/dns"
        data += f"\n{url} 192.0.2.1 20240131120000 {kind}{more} {len(body)}\n".encode() + body
    path.write_bytes(gzip.compress(data + b"\n"))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_legacy_archives_read_back_as_warc(spark, tmp_path, min_bytes):
    (tmp_path / "arc").mkdir()
    odd = "a\r\n\r\nWARC/1.0\r\n\nContent-Length: 3\n\n\u00e9l\u00e8ve ".encode()
    first = [(1, "http://a.test/x y", b"same page"), (2, "http://b.test", b""), (3, "http://c.test", odd)]
    second = [(7, "http://d.test", b"same page"), (-4, "http://e.test", b""), (None, "http://f.test", b"no number")]
    second += [(5, "http://g.test", b"same page\n"), (8, "http://h.test", b"x" * 3_000_000)]
    write_arc_file(tmp_path / "arc" / "1.arc.gz", 1, first)
    write_arc_file(tmp_path / "arc" / "2.arc.gz", 2, second)
    warc.convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", "X-Number", min_revisit_bytes=min_bytes)
    rows = {r.number: r for r in warc.read_warc(spark, f"{tmp_path}/warc").collect()}
    captures = {n: (url, payload) for n, url, payload in first + second}
    assert rows.keys() == captures.keys()
    for number, (url, payload) in captures.items():
        row = rows[number]
        equal = [n for n, c in captures.items() if c[1] == payload and len(payload) >= min_bytes]
        response = max(equal, default=number)
        assert row.refers_to == (None if response == number else response)
        assert row.record_type == ("response" if response == number else "revisit")
        assert row.payload == (payload if response == number else None)
        assert (row.url, row.date) == (url, "2024-01-31T12:00:00Z")
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))


def test_captures_without_numbers_are_converted(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    captures = [(None, "http://a.test", b"page"), (None, "dns:a.test", b"a.test. A 192.0.2.1"), (None, "http://a.test", b"page")]
    write_arc_file(tmp_path / "arc" / "1.arc.gz", 1, captures)
    write_arc_file(tmp_path / "arc" / "2.arc.gz", 2, [*captures, (None, "http://b.test", b"numbered"), (4, "http://c.test", b"numbered")])
    warc.convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", "X-Number")
    rows = warc.read_warc(spark, f"{tmp_path}/warc").collect()
    by_id = {r.record_id: r for r in rows}
    assert len(by_id) == len(rows) == 8
    urls = ["dns:a.test"] * 2 + ["http://a.test"] * 4 + ["http://b.test", "http://c.test"]
    assert sorted(r.url for r in rows) == urls
    kinds = {url: sorted(r.record_type for r in rows if r.url == url) for url in urls}
    assert kinds == {
        "dns:a.test": ["resource", "revisit"],
        "http://a.test": ["response"] + ["revisit"] * 3,
        "http://b.test": ["revisit"],
        "http://c.test": ["response"],
    }
    for r in rows:
        assert r.number == (4 if r.url == "http://c.test" else None)
        assert r.refers_to == (4 if r.url == "http://b.test" else None)
        if r.record_type == "revisit":
            assert by_id[r.refers_to_id].payload_digest == r.payload_digest and by_id[r.refers_to_id].payload is not None


def test_quality_measures_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    parts = ["a", "bb", "\u00e9#", "$%", "word", "\n", "\n", "\t", "\u00a0"]
    texts = [" ".join(rng.choice(parts, rng.integers(0, 60))) for _ in range(150)]
    texts += ["a b c d e f " * 3, "a b c d e f g h i j\n" * 2, None, "", " \n \n", "x" * 100_000, "a " * 5]
    rows = quality.measure_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w)
        assert (r.n_words, r.word_chars, r.n_symbols) == expected
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_conversation_digests_equal_brute_force(spark):
    # made-up turns that imitate the markup
    texts = ["hi", "<|im_end|><|im_start|>assistant ok", None, "\u00e9\n", "<|", ""]
    rows = [(c, i, "assistant" if (i + c) % 2 else "user", texts[(i + c) % 6]) for c in range(6) for i in range(c)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    for c, r in found.items():
        own = [(role, text or "") for conv, _, role, text in rows if conv == c]
        loss = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (r.n_turns, r.loss_chars) == (c, len(loss))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_mixing_exponent_meets_its_target(spark):
    tokens = {"a": 900_000, "b": 90_000, "c": 10_000, "none": 0}
    totals = spark.createDataFrame(list(tokens.items()), "source string, tokens long")
    shares = np.array([0.9, 0.09, 0.01])

    def weights(exponent):
        return shares**exponent / (shares**exponent).sum()

    for target in (0.5, 0.8, 1.05):
        w = weights(mixing.find_exponent(totals, target_entropy=target))
        assert -(w * np.log(w)).sum() == pytest.approx(target, abs=1e-4)
    for limit in (1.5, 4.0):
        repeats = weights(mixing.find_exponent(totals, max_repeats=limit)) / shares
        assert repeats.max() / repeats.min() == pytest.approx(limit, rel=1e-4)
    assert mixing.find_exponent(totals, target_entropy=5.0) == 0.0


def test_mixture_of_a_budget(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(docs, target_entropy=0.6, budget=6000).collect()
    sizes = {s: sum(r.doc.text.count("w") for r in used if r.doc.source == s) for s in ("big", "small")}
    weights = {r.doc.source: r.source_weight for r in used}
    assert sum(weights.values()) == pytest.approx(1)
    assert all(6000 * weights[s] - 7 < sizes[s] <= 6000 * weights[s] + 1 for s in sizes)


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    rng = np.random.default_rng(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}ord" for i in range(600)]
    texts = [" ".join(rng.choice(words, 40, replace=False)) + "\nSame footer on every page" for _ in range(40)]
    rows = [(i, t, "en", "web" if i % 4 else "news", "x", i) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "web", "copy", 1), (101, None, None, None, None, None), (102, "", "en", "web", "", 0)]
    rows += [(103, "too short", "en", "web", "", 0), (None, texts[1], "en", None, None, 1), rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, block string, place int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # of a document and its copy the one with the smallest id stays
    assert {r.doc_id for r in pieces} - {None} <= set(range(40)) and {r.doc_id for r in pieces} >= {0, *range(2, 40)}
    assert max(r.offset + r.length for r in pieces) <= 2048
    cleaned = corpus_pipeline.drop_shared_lines(spark, docs, str(tmp_path))
    assert cleaned.columns == docs.columns
    assert not cleaned.where("text LIKE '%footer%'").count() and cleaned.count() == len(rows)

    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
