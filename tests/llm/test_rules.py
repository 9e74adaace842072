import random
import re

from pyspark.sql import functions as F

from billfold.llm import chat, ordinal, secrets

# Shifts and made-up passwords whose texts have equal 32-bit hashes.
SAME_HASH = [(0, "madeup000000277010"), (9, "madeup000000249119")]
BASE = [("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]


def test_secrets_equal_plain_patterns(spark, odd_docs):
    # Credentials and texts here are made up for the test.
    parts = ["password", "Token", "api_key", "'", '"', " ", ":", "=", "abc", "deadbeef00", "AKIA", "ABCDEFGH12", "é", "\n", "user", "0123456789abcdef"]
    r = random.Random(1)
    docs = odd_docs.union(spark.createDataFrame([(i + 100, "".join(r.choices(parts, k=r.randint(0, 40)))) for i in range(300)], "doc_id BIGINT, text STRING"))
    want = []
    for doc_id, text in docs.collect():
        found = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, group, least) in enumerate(BASE)
                       for m in p.finditer(text or "") if len(m[group]) >= least)
        want.append((doc_id, [s for *_, s in found]))
    got = [(r.doc_id, [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]) for r in secrets.scan_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_texts_of_one_id_keep_their_own_secrets(spark):
    # Made-up passwords; the two texts have the same 32-bit hash (Spark's hash function).
    texts = [f"{'- ' * shift}password: {word}" for shift, word in SAME_HASH]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id BIGINT, text STRING")
    assert docs.select(F.hash("text")).distinct().count() == 1
    assert {r.text for r in secrets.mask_secrets(docs).collect()} == {f"{'- ' * shift}[secret]" for shift, _ in SAME_HASH}


def test_weak_secrets_need_their_complement(spark):
    # Made-up credentials.
    weak = "Zx9Kq2Lm8Pq4Rt7Yv1Bn3"
    docs = spark.createDataFrame([(1, f"see {weak} here"), (2, f"client_id: acme77 and {weak}"), (3, "client_id: acme77"), (4, f"client_id: acme77 {'- ' * 300}{weak}")],
                                 "doc_id BIGINT, text STRING")
    assert {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in secrets.scan_documents(docs).collect()} == {
        1: [], 2: ["identifier", "secret"], 3: [], 4: []}
    assert secrets.mask_secrets(docs).where("doc_id = 2").first().text == "[secret] and [secret]"


def kinds(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.spans for r in secrets.scan_documents(docs).collect()}
    return [[s.split(":")[0] for s in found[i].split(",") if s] for i in range(len(texts))]


def test_no_part_is_its_own_complement(spark):
    # Made-up links and credentials.
    weak = "Zx9Kq2Lm8Pq4Rt7Yv1Bn3"
    assert kinds(spark, ["see https://example.com/blog/2023/my-long-post-title for more", f"user_name: {weak}",
                         f"postgres://admin:{weak}@db.example.com/main", f"https://{weak}@example.com", f"https://example.com {weak}"]) == [
        [], [], ["secret"], ["secret"], ["secret"]]


def test_scope_is_what_stands_between_parts(spark):
    # Made-up links and credentials.
    weak, far = "Zx9Kq2Lm8Pq4Rt7Yv1Bn3", "Zx9Kq2Lm8Pq4Rt7Yv1Bn3" * 30
    assert kinds(spark, [f"{far} client_id: acme77", f"{far} https://example.com", f"https://example.com/{'a.' * 300} {weak}", f"ftp://me:pw@example.com/{'a.' * 300} {weak}",
                         f"client_id: acme77{' ' * 200}{weak}", f"client_id: acme77{' ' * 201}{weak}"]) == [
        ["secret", "identifier"], ["secret"], ["secret"], ["secret"], ["identifier", "secret"], []]


def test_chat_reads_back_and_counts_attachments(spark):
    schema = f"conv_id BIGINT, turn BIGINT, role STRING, content ARRAY<STRUCT<{', '.join(p.replace(' ', ': ') for p in chat.PART.split(', ')) }>>"
    said = r"<|end|> <\|turn|> <\\|x|> </s>[INST]"  # control strings as a user may write them, made up
    text = lambda t: ("text", t, None, None, None, None, None)
    rows = [(1, 1, "assistant", [text(said), ("image", None, "a.png", 56, 29, None, None), text("ok")]), (1, 0, "user", [text(said)]),
            (2, 0, None, None), (None, 0, "user", [("audio", None, "b.wav", None, None, 1.5, None), text(None)])]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, schema))
           .withColumns({"read": chat.read_turns(F.col("formatted")), "loss": chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))}).collect()}
    assert [t.role for t in got[1].read] == ["user", "assistant"] and got[1].read[0].text == said
    assert got[1].loss == said + "ok" and [(a.ref, a.tokens) for a in got[1].attachments] == [("a.png", 4)]
    assert got[2].loss == "" and got[None].media_tokens == 38


def test_classifier_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    ratings = ordinal.ratings_from_labels(spark.read.parquet(f"{sf001}/labels.parquet"))
    model = ordinal.fit(docs, ratings.where("doc_id % 4 > 0"))
    held = ordinal.rate(docs, model).join(ratings.where("doc_id % 4 = 0 AND grade IS NOT NULL"), "doc_id")
    assert held.agg(F.avg((F.col("kept") == (F.col("grade") == 2)).cast("int"))).first()[0] > 0.85
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()


def test_classifier_without_labels_keeps_all(odd_docs, spark):
    model = ordinal.fit(odd_docs, spark.createDataFrame([], "doc_id BIGINT, grade INT"))
    assert ordinal.rate(odd_docs, model).where("kept").count() == odd_docs.count()
