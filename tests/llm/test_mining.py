"""Phrases, hard negatives and address verdicts against plain versions on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from billfold.llm import collocations, hard_negatives, url_filter
from tests.oracle import assert_matches


@pytest.mark.parametrize("sampled", [0.02, 1.0])  # at 1, all common pairs are known and split
def test_phrases_equal_sql(spark, odd_docs, scratch_dir, monkeypatch, sampled):
    monkeypatch.setattr(collocations, "SAMPLED", sampled)
    r = random.Random(3)
    words = ["New", "york", "city", "the", "of", "a", "Straße", "x" * 300, "中文", "\x00", "*"]
    rows = [(i, "".join(r.choice(words) + r.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b"]) for _ in range(r.randint(0, 60))),
             r.choice(["en", "de", None, "und"])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING").unionByName(
        odd_docs.withColumn("lang", F.lit(None).cast("string")))
    docs.withColumn("n", F.lit("other")).write.parquet(f"{scratch_dir}/made/documents.parquet")
    spark.read.parquet(f"{scratch_dir}/made/documents.parquet").toPandas().to_parquet(f"{scratch_dir}/documents.parquet")
    assert_matches(collocations.document_collocations(spark, scratch_dir), scratch_dir, collocations.STRONGEST_PHRASES_SQL)


def test_phrases_of_stored_documents_equal_sql(spark, sf001):
    assert_matches(collocations.document_collocations(spark, sf001), sf001, collocations.STRONGEST_PHRASES_SQL)


def test_no_phrases_without_documents(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit("en"))
    assert collocations.collocations(docs.where("false")).count() == 0
    assert collocations.collocations(docs.where("text is null")).count() == 0


def test_hard_negatives_equal_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 11)
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 12))
    # Every third vector is the same one; some are zero.
    rows = [(i, [float(x) for x in (centres[0] if i % 3 == 0 else 0 * centres[0] if i % 29 == 0 else
                                    centres[r.integers(6)] + r.normal(size=12) / 3)], int(r.integers(3))) for i in range(500)]
    odd = [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * 12, 1), (1030, [float("inf")] * 12, 1), (1040, [1.0] * 12, None),
           (None, [1.0] * 12, 1), (1050, [], 1), (1060, [1.0, 2.0], 2)]
    vectors = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT").withColumn("score", F.lit("other"))
    got = sorted(map(tuple, hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))

    sound = [(i, np.pad(np.floor(256 * np.array(v, np.float32).astype(float)), (0, 12 - len(v))).astype(int), label)
             for i, v, label in rows + odd[-2:]]
    want = []
    for a, v, label in sound:
        if a % 10:
            continue
        ranked = sorted((-int(v @ w), i, other) for i, w, other in sound if i != a)
        for p, positive, _ in [x for x in ranked if x[2] == label][:5]:
            fit = [x for x in ranked if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            want += [(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fit)]
    assert len(want) > 500 and got == sorted(want)
    assert hard_negatives.hard_negatives(vectors.where("false"), F.lit(True)).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://Shop.COM/a?b", "https://example.com/en/1", "https://www.example.com/en/1#x", "https://m.example.com/en/1", "http://example.com/de/1",
            "http://x.net/es/", "http://x.net/fr", "http://notexample.com/en/", "http://com/", "http://x.com", "com/", None, "a://b://c.com/d", ""]
    rules = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_addresses(
        spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING").withColumn("host", F.lit(1)), url_filter.RULES).collect()}
    assert [rules[i][:3] for i in range(len(urls))] == [
        ("shop.com", "/a", "com/"), ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/1", "www.example.com/en/"),
        ("m.example.com", "/en/1", "example.com/en/"), ("example.com", "/de/1", "com/"), ("x.net", "/es/", "net/es/"), ("x.net", "/fr", None),
        ("notexample.com", "/en/", "com/"), ("com", "/", "com/"), ("x.com", "", None), ("", "", None), ("", "", None), ("b:", "//c.com/d", None), ("", "", None)]
    assert {v[3] for v in rules.values()} <= {"allow", "block"} and rules[0][3] == "allow" and rules[5][3] == "block"


def test_models_judge_addresses_that_no_rule_fits(spark):
    r = random.Random(5)
    good, bad = ["garden", "library", "museum", "weather"], ["casino", "jackpot", "freebets", "pills"]
    # Made-up addresses: those under .com and .net have rules, those under .org look like one or the other.
    rows = [(i, f"http://{r.choice(kind)}{r.choice(kind)}.{top}/{r.randint(1, 999)}", kind is good)
            for i, (kind, top) in enumerate((k, t) for k, t in ((good, "com"), (bad, "net"), (good, "org"), (bad, "org")) for _ in range(200))]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, good BOOLEAN")
    judged = url_filter.judge_addresses(pages, [("allow", "com/"), ("block", "net/")]).where("rule is null").join(pages, "page_id")
    assert judged.count() == 400
    assert judged.where((F.col("verdict") == "allow") == F.col("good")).count() >= 380
    none = url_filter.judge_addresses(pages.where("false"), url_filter.RULES)
    assert none.count() == 0
