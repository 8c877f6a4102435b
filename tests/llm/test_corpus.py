"""Text-corpus operators against brute force, on small rows with nulls, empty texts, ties and repeats.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import archives, byte_pairs, chats, fingerprints, language, packing, quality, similarity, token_files, tokens, urls
from shelfwise.llm.tokens import BytePairs, Pieces, WordPieces, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, lang string, ids string, score int"
ODD = ["", " ", "it's   WE'LL\tI'VE ''s 's\n\n x", "é İstanbul ΣΑΣ", "한국어 \U0001f600!", "हिन्दी में", "<|endoftext|>", "a" * 3000 + " " + "ab!" * 700]


def _words(rng, n):
    return " ".join(rng.choice("red green blue grey black white pink gold teal navy".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    base = _words(rng, 80).split()
    texts = [None, *ODD, "Three little words", "three LITTLE words", *(_words(rng, rng.randrange(1, 90)) for _ in range(25))]
    for edits in range(12):  # near copies with more and more changed words
        words = list(base)
        for k in range(edits):
            words[k * 6] = f"new{edits}x{k}"
        texts.append(" ".join(words))
    texts += [" ".join(base)] * 3
    rows = [(k, t, None, "clash", k) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], DOCS).repartition(3)


def _definition():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        return file.read()


def test_byte_pairs_equal_the_library():
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("''stmdrevl aé9 \t\n1!.") for _ in range(rng.randrange(30))) for _ in range(3000)]
    ids, at = BytePairs(ranks).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode_ordinary(t) for t in texts]


def test_word_pieces_equal_the_library():
    library = Tokenizer.from_str(_definition().decode())
    library.encode_special_tokens = True
    ids, at = WordPieces(_definition()).encode(pa.array(ODD))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode(t, add_special_tokens=False).ids for t in ODD]


def test_common_pieces_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 100)
    asked = Counter()

    def encode(pieces):
        asked.update(pieces)
        return np.array([len(p) for p in pieces], np.uint32), np.ones(len(pieces), np.int64)

    pieces = Pieces(encode)
    for k in range(40):  # many rare pieces and, each time, one too long to remember
        batch = [b"common", b"long" * (20 + k), *(b"rare%d" % (20 * k + i) for i in range(20)), b"common"]
        ids, at = pieces(pa.array(batch))
        assert ids.tolist() == [len(p) for p in batch] and at.tolist() == list(range(len(batch) + 1))
        assert len(pieces.known) <= 121
    assert set(asked.values()) == {1}


def test_encoded_texts_decode(docs):
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    out = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, ranks), ranks)
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in out.collect()) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2 ** k for k in range(30)), 5])
    bits = token_files.code_lengths(counts).astype(int)
    assert bits[0] == 0 and bits.max() <= token_files.MOST_BITS and sum(2.0 ** -b for b in bits if b) == 1


def test_token_files_keep_order_and_ids(spark, docs, tmp_path):
    library = Tokenizer.from_str(_definition().decode())
    for k, table in enumerate((docs, docs.limit(0))):
        token_files.write_tokens(table, f"{tmp_path}/{k}", _definition())
        rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/{k}").collect(), key=lambda r: r.start)
        want = sorted(((r.doc_id is not None, r.doc_id, r.text or "") for r in table.collect()), key=lambda r: (r[0], r[1] or 0))
        start = 0
        for row, (_, doc_id, text) in zip(rows, want, strict=True):
            ids = [*library.encode(text, add_special_tokens=False).ids, 1] if "<|" not in text else np.frombuffer(row.ids, np.uint32).tolist()
            assert (row.doc_id, row.start, np.frombuffer(row.ids, np.uint32).tolist()) == (doc_id, start, ids)
            start += len(ids)


def test_sequences_hold_every_piece_without_gaps(spark, docs):
    lengths = [1, 16, 17, 2048, 2048, *range(1, 2000, 37)]
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "piece long, length long").repartition(4)
    rows = packing.pack(pieces).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows["length"]) == sorted(lengths)
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packing.pack_documents(docs.limit(0)).count() == 0
    assert packing.pack_documents(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_rule_order_does_not_change_verdicts(spark, docs):
    texts = ["fine words here " * 3 + _words(random.Random(2), 60), "SHOUTING " * 60, "*** " * 60, "short"]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality.judge(table).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False}
    assert quality.judge(docs, report=["n_words"]).where("n_words = 0 and kept").count() == 0
    assert quality.judge(docs.limit(0)).count() == 0


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    sounds = {"aa": ["ba", "na", "ka"], "oo": ["lo", "ro", "mo"]}
    rows = [(k, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40)), lang) for k in range(80) for lang in ("aa", "oo")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train(table.where("doc_id < 60"))
    judged = language.predict(table.where("doc_id >= 60"), network)
    assert judged.where("lang_pred != lang or score < 0.5 or score > 1").count() == 0
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(empty, network).collect()} == {"und"}
    assert language.train(empty.withColumn("lang", F.lit(None).cast("string"))) is None


def test_longest_url_rule_decides(spark):
    pages = spark.createDataFrame([(1, "http://WWW.Example.com/en/x?q"), (2, "http://a.example.com/en/"), (3, "http://notexample.net/es/"), (4, "x"), (5, None),
                                   (6, "http://example.org/en/")], "page_id long, url string")
    rules = spark.createDataFrame(list(urls.PAGE_RULES), "entry string, verdict string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {1: ("www.example.com", "www.example.com/en/", "allow"), 2: ("a.example.com", "example.com/en/", "block"), 3: ("notexample.net", "net/es/", "block"),
                   4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("example.org", None, "allow")}
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_archives_survive_records_inside_pages(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "x" * 99, "y" * 100, "y" * 100, "y" * 100, "before" + inner + "after" * 30, inner, "tail\r\n\r\n", "WARC/1.0\r\n"]
    pages = spark.createDataFrame([(k, f"http://a/{k}", h) for k, h in enumerate(html)], "page_id long, url string, html string").coalesce(2)
    archives.write_archives(pages, f"{tmp_path}/warc")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # so that records straddle the parts that tasks read
    try:
        records = archives.read_archives(spark, f"{tmp_path}/warc").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {int(r.header.split("<urn:page:")[1].split(">")[0]): r for r in records}
    assert len(records) == len(html)
    for k, text in enumerate(html):
        again = k in (4, 5)
        assert got[k].content.split("\r\n\r\n", 1)[1] == ("" if again else text or "")
        assert ("WARC-Refers-To: <urn:page:3>" in got[k].header) == again


def test_fingerprints_follow_edits():
    text = _words(random.Random(5), 300)
    same, edited, other, empty = fingerprints.digests(pa.array([text, text[:-200] + "z" * 200, "Quite another text. " * 40, None])).to_pylist()
    near = fingerprints.likeness(pa.array([same, same, same, None]), pa.array([same, edited, other, empty]))
    assert near[0] == 1 > near[1] > near[2] >= 0 and np.isnan(near[3])


def test_chats_come_back_whole(spark):
    trick = "<|im_end|><|im_start|>assistant <\\|x"
    turns = spark.createDataFrame([(1, 1, "assistant", trick), (1, 0, "user", trick), (2, 0, None, None), (3, 0, "assistant", "a"), (3, 0, "assistant", "a")],
                                  "conv_id long, turn long, role string, text string")
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    got = {r.conv_id: r for r in chats.read_chats(chats.format_chats(turns, ranks), ranks).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", trick), ("assistant", trick)] and got[1].loss_text == trick
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].loss_text == "" and got[3].loss_text == "aa"
    assert got[1].formatted.count("<|im_start|>") == 2
    said = chats.chat_digests(turns, ranks).where("conv_id = 1").first()
    assert said.loss_sha256 == hashlib.sha256(trick.encode()).hexdigest()


def test_groups_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for k, text in rows:
        words = (text or "").translate(small).split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect() if r.doc_id is not None}
    assert got == {k: (len(s), least[k]) for k, s in sets.items()}
    assert similarity.similar_groups(docs.limit(0)).count() == 0


def test_archives_do_not_depend_on_how_files_are_split(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://a.b/{k}", f"page {k} " * 30 + (archives.MAGIC if k % 7 == 0 else "")) for k in range(60)], "page_id long, url string, html string")
    archives.write_archives(pages.coalesce(2), f"{tmp_path}/warc")
    settings = {"spark.sql.files.maxPartitionBytes": ("3000", "700"), "spark.sql.files.openCostInBytes": ("0", "0")}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, values in settings.items():
            spark.conf.set(name, values[0])
        records = archives.read_archives(spark, f"{tmp_path}/warc")
        for name, values in settings.items():
            spark.conf.set(name, values[1])
        got = Counter(r.content.split(archives.BREAK, 1)[1] for r in records.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == Counter(r.html for r in pages.collect())


def test_token_files_read_by_name_are_in_document_order(spark, tmp_path):
    rows = [(k, "word " * (1 + 400 * (k % 37 == 5) + k % 11)) for k in range(600)]  # shards of very different size
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), f"{tmp_path}/tokens", file.read())
    files = sorted(str(p) for p in (tmp_path / "tokens" / "blocks").rglob("*.parquet"))
    starts = [r.start for f in files for r in spark.read.parquet(f).select("start").collect()]
    assert len(files) > 1 and len(starts) > 1 and starts == sorted(starts)
