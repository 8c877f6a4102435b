"""URL rules, text measures, packed sequences and the corpus pipeline against plain loops.  All rows are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import byte_pairs, packing, quality, urls
from shelfwise.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_url_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(6)
    hosts = [".".join(rng.choices(["a", "b", "com", "net", "xn"], k=rng.randrange(1, 5))) for _ in range(40)]
    paths = ["/" + "/".join(rng.choices(["en", "de", "x"], k=rng.randrange(4))) for _ in range(20)]
    rules = [(rng.choice(hosts) + rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(60)]
    rules += [(entry, "allow") for entry, _ in rules[:5]]
    addresses = [None, "", "no scheme/en", "http://", "http://A.com", "ftp://x?://a.com/en", "http://a.com/" + "en/" * 3000, "http://a.com/en"]
    addresses += [f"http://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '/more', '?q=/en', '#en'])}" for _ in range(300)]
    want = []
    for k, address in enumerate(addresses):
        rest = (address or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0].lower()
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = []
        for entry, _ in rules:
            at, start = entry[:entry.index("/")], entry[entry.index("/"):]
            if (host == at or host.endswith("." + at)) and path.startswith(start):
                fits.append((len(entry), len(at), entry))
        rule = max(fits)[2] if fits else None
        want.append((k, "clash", host, path, rule, min((v for e, v in rules if e == rule), default="allow")))
    pages = spark.createDataFrame([(k, "clash", "old", a) for k, a in enumerate(addresses)], "page_id long, best string, host string, url string").repartition(3)
    listed = spark.createDataFrame(rules, "entry string, verdict string")
    got = urls.judge_urls(pages, listed).select("page_id", "best", "host", "path", "rule", "verdict")
    assert sorted(map(tuple, got.collect())) == want
    assert urls.judge_urls(pages.limit(0), listed).count() == 0


def test_measures_equal_counting_in_each_text(spark):
    rng = random.Random(7)
    texts = [None, "", " \n\t", "é *é* é\n\né *é* é\n x", "a b a b a b", "<<|>>"]
    texts += ["".join(rng.choices(["a", "b ", "é", "\n", "# ", " ", "\t", " ", "A$"], k=rng.randrange(200))) for _ in range(200)]
    want = []
    for k, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        want.append((k, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    table = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    assert sorted(map(tuple, quality.judge(table, report=measures).select("doc_id", *measures).collect())) == want


def test_packed_pieces_are_the_ids_of_their_documents(spark):
    rng = random.Random(9)
    texts = [None, "", "word", *(" ".join(rng.choices(["red", "Green", "blue", "1", "é"], k=rng.choice([5, 90, 700, 5000]))) for _ in range(40))]
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for k, t in enumerate(texts)}
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert Counter((r.doc_id, i) for r in rows for i in range(r.start, r.start + r.length)) == Counter((k, i) for k, x in ids.items() for i in range(len(x)))
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id]) for r in rows)


def test_columns_named_like_results_are_replaced(spark):
    pieces = spark.createDataFrame([(20, "old", "old"), (7, "old", "old")], "length long, offset string, sequence_id string")
    assert sorted(r.offset for r in packing.pack(pieces).collect()) == [0, 20] and len(packing.pack(pieces).columns) == 3
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(spark.createDataFrame([(1, "text")], "doc_id long, text string"), ranks).withColumn("decoded", F.lit("old"))
    assert bytes(byte_pairs.decode_texts(encoded, ranks).first().decoded) == b"text"


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(11)
    sounds = {"aa": ["ba", "na", "ka", "ta"], "oo": ["lo", "ro", "mo", "so"]}
    prose = [(lang, " ".join("".join(rng.choices(sounds[lang], k=4)) for _ in range(120))) for _ in range(40) for lang in sounds]
    rows = [(k, text, lang, "s", len(text)) for k, (lang, text) in enumerate(prose)]
    bad = [None, "", "short", "same words again " * 60]
    rows += [(100 + k, text, None, None, None) for k, text in enumerate([*bad, prose[0][1], prose[1][1] + " end"])]
    rows += [rows[3]]
    columns = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()} == set(range(len(prose)))
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
