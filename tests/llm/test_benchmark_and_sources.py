"""Benchmark passages, text search and source divergence against reference SQL.

All texts here are made up for the tests: nulls, empty texts, ties, repeated and very long texts.
"""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import diff, duck, rows_of_duck, rows_of_spark
from shelfwise.llm import contamination, corpus_sql, divergence, lexical_search, terms

CLASHING = "item long, n_hit string, passages int, rank int, n long, value string, score int, terms string"


def _text(rng, n):
    return " ".join(rng.choice("a Á b9 C-c dd Ee f! g h1 i'i É".split()) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(7)
    items = [(k, _text(rng, n)) for k, n in enumerate([0, 1, 2, 5, 9, 10, 11, 30, 30])] + [(9, None), (10, "a b9"), (2, "A, B9"), (11, "never seen")]
    texts = [None, "", "!?", "a", "A b9", items[7][1], items[7][1] + " x " + items[8][1], items[5][1].upper(), _text(rng, 3000), _text(rng, 9)]
    texts += [_text(rng, rng.randrange(60)) for _ in range(60)] + [texts[-1]] * 3
    docs = [(k, t, rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "ß", None, "s10"])) for k, t in enumerate(texts)]
    docs.append((len(docs), "   ", "no words here", "one source"))
    docs.append((len(docs), None, "no words here", "another"))
    clash = F.from_json(F.lit("{}"), CLASHING)
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").select("*", clash.alias("c")).select("*", "c.*").drop("c")
    return documents.repartition(3), spark.createDataFrame(items, "item_id long, text string"), docs, items


@pytest.fixture
def con(tables):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", tables[2])
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", tables[3])
    return con


def _same(got, want):
    assert got == want, diff(got, want)


@pytest.mark.parametrize("item_bytes", [terms.ITEM_BYTES, 60])
def test_passages_equal_reference_sql(tables, con, monkeypatch, item_bytes):
    monkeypatch.setattr(terms, "ITEM_BYTES", item_bytes)  # several blocks of items
    found = contamination.find_passages(tables[0], tables[1])
    assert found.columns == [c for c in tables[0].columns if c not in ("n_hit", "passages")] + ["n_words", "n_hit", "items", "passages"]
    rows = found.select("doc_id", "n_words", "n_hit", F.size("items"), F.sha2(F.concat_ws(",", "items"), 256), F.col("n_hit") > 0)
    _same(rows_of_spark(rows), rows_of_duck(con, corpus_sql.PASSAGE_OVERLAP_SQL))
    covered = found.select("n_hit", F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1).alias("n"))
    assert covered.where("n != n_hit").count() == 0


def test_search_equals_reference_sql(tables, con, monkeypatch):
    unique = "item_id != 2"  # this id names two items, which are ranked apart
    want = rows_of_duck(con, f"SELECT * FROM ({corpus_sql.LEXICAL_SEARCH_SQL}) WHERE {unique}")
    for item_bytes, bucket in [(terms.ITEM_BYTES, lexical_search.BUCKET), (100, 3)]:
        monkeypatch.setattr(terms, "ITEM_BYTES", item_bytes)
        monkeypatch.setattr(lexical_search, "BUCKET", bucket)
        found = lexical_search.best_documents(tables[0].coalesce(1), tables[1])
        _same(rows_of_spark(found.where(unique)), want)
    assert found.where("item_id = 2").groupBy("rank").count().where("count != 2").count() == 0


@pytest.mark.parametrize("cells", [divergence.FRAGMENT_CELLS, 7])
def test_divergence_equals_reference_sql(tables, con, monkeypatch, cells):
    monkeypatch.setattr(divergence, "FRAGMENT_CELLS", cells)  # several fragments
    _same(rows_of_spark(divergence.source_divergence(tables[0])), rows_of_duck(con, corpus_sql.SOURCE_DIVERGENCE_SQL))


def test_empty_tables(tables):
    docs, items = tables[0], tables[1]
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert contamination.find_passages(docs, items.limit(0)).where("n_hit > 0 or size(items) > 0").count() == 0
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    count, total, terms_ = 7 * 10 ** 13 + 5, 9 * 10 ** 14 + 1, 10 ** 7
    assert divergence.share(np.array([count]), total, terms_).tolist() == [1 + 10 ** 9 * (count + 2) // (total + 2 * terms_)]


@pytest.mark.parametrize("job, sql", [(contamination.contaminated_documents, corpus_sql.PASSAGE_OVERLAP_SQL),
                                      (lexical_search.benchmark_matches, corpus_sql.LEXICAL_SEARCH_SQL),
                                      (divergence.divergence_audit, corpus_sql.SOURCE_DIVERGENCE_SQL)])
def test_whole_tables_equal_reference_sql(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "odd")
    _same(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))
