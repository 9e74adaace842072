import re
from collections import Counter

from pyspark.sql import functions as F

from billfold.llm import decontamination, near_copies, repetition, substrings

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def letters(seed: int, count: int, most: int, choice: str = "ab"):
    """Texts of few different words, so that much repeats; made up for the tests."""
    import random
    r = random.Random(seed)
    return [" ".join(r.choice(choice) for _ in range(r.randint(0, most))) for _ in range(count)]


def test_benchmark_items_equal_a_plain_search(spark, odd_docs, monkeypatch):
    items = [*enumerate(letters(1, 12, 14)), (None, "b b b a"), (3, None), (4, "the cat")]
    docs = odd_docs.union(spark.createDataFrame([(i + 100, t) for i, t in enumerate(letters(2, 150, 60, "abbbaac"))], "doc_id BIGINT, text STRING"))
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    windows: dict = {}
    for i, text in items:
        words = WORDS.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(i)

    def check():
        for r in decontamination.find_items(docs, benchmark).collect():
            words, hit, found = WORDS.findall((r.text or "").translate(LOWER)), set(), set()
            for n in {len(w) for w in windows}:
                for k in range(len(words) - n + 1):
                    if ids := windows.get(tuple(words[k:k + n])):
                        hit |= set(range(k, k + n))
                        found |= ids
            assert (r.found.n_words, r.found.n_hit) == (len(words), len(hit))
            assert r.found["items"] == sorted(str(i) for i in found if i is not None)

    check()
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 8)
    check()


def test_benchmark_is_held_in_blocks_of_bytes(spark, monkeypatch):
    held, phrases = [], decontamination.Phrases.of
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 30)
    monkeypatch.setattr(decontamination.Phrases, "of", lambda names, texts, size: held.append(texts) or phrases(names, texts, size))
    items = [(i, f"item{i} has words{i}") for i in range(4)]
    docs = spark.createDataFrame([(1, "; ".join(t for _, t in items)), (None, items[0][1]), (2, "none")], "doc_id BIGINT, text STRING")
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id BIGINT, text STRING"))
    assert {r.doc_id: (r.found.n_hit, r.found["items"]) for r in found.collect()} == {1: (12, ["0", "1", "2", "3"]), None: (3, ["0"]), 2: (0, [])}
    assert [len(texts) for texts in held] == [1, 1, 1, 1]


def test_no_benchmark_and_no_documents(odd_docs, spark):
    none = spark.createDataFrame([], "item_id BIGINT, text STRING")
    assert all(r.found.n_hit == 0 for r in decontamination.find_items(odd_docs, none).collect())
    assert decontamination.find_items(odd_docs.limit(0), none).count() == 0


def test_cut_removes_whole_words(spark):
    docs = spark.createDataFrame([(1, "Say: one two three, ok")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, "one TWO three")], "item_id BIGINT, text STRING")
    found = decontamination.find_items(docs, items)
    assert found.select(decontamination.cut(F.col("text"), F.col("found.spans"))).first()[0] == "Say: , ok"


def test_repeats_equal_a_plain_search(spark):
    docs = list(enumerate(letters(3, 200, 30)))
    got = {r.doc_id: r.kept for r in substrings.remove_repeats(spark.createDataFrame(docs, "doc_id BIGINT, text STRING").repartition(5), 4, 3).collect()}
    seen = set()
    for i, text in docs:
        words, gone = text.split(), set()
        for k in range(len(words) - 3):
            gone |= set(range(k, k + 4)) if (w := tuple(words[k:k + 4])) in seen else set()
            seen.add(w)
        assert got[i] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeats_keep_rows_of_odd_documents(odd_docs):
    assert substrings.remove_repeats(odd_docs).count() == odd_docs.count()
    assert substrings.remove_repeats(odd_docs.limit(0)).count() == 0


def test_repeated_windows_in_a_text(odd_docs):
    rows = odd_docs.select("text", repetition.repetition(F.col("text")).alias("m")).collect()
    for r in rows:
        words = BLANKS.findall(r.text or "")
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        hit = {p for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for p in range(k, k + 5)}
        assert (r.m.n_words, r.m.n_repeat_words, r.m.word_chars) == (len(words), len(hit), sum(map(len, words)))


def groups(docs, size=4, percent=85):
    sets = []
    for _, text in docs:
        words = BLANKS.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {d: docs[r][0] for (d, _), r in zip(docs, root)}


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    import random
    r = random.Random(4)
    base, docs = [r.choices("abcdefghijkl", k=60) for _ in range(4)], []
    for i in range(160):
        words = list(r.choice(base))
        for _ in range(r.randint(0, 4)):
            words[r.randrange(60)] = r.choice("xyzuvw")
        docs.append((i, " ".join(words[:r.choice([60, 60, 57, 2, 0])])))
    frame, want = spark.createDataFrame(docs, "doc_id BIGINT, text STRING"), groups(docs)
    assert {r.doc_id: r.component_id for r in near_copies.group_near_copies(frame).collect()} == want
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 3000)
    assert {r.doc_id: r.component_id for r in near_copies.group_near_copies(frame).collect()} == want


def test_smallest_sets_that_are_alike(spark):
    # Each text with and without one more word; made up for the test.
    for size, percent, phrase in ((4, 85, 6), (5, 80, 4)):
        whole = [f"{c}{k}" for c in "ab" for k in range(phrase + size - 1)]
        texts = [whole[:phrase + size - 1], whole[:phrase + size], whole[-phrase - size + 2:], whole[-phrase - size + 2:] + ["c"]]
        repeated = [f"r{k}" for k in range(phrase)] * 5
        docs = [(i, " ".join(words)) for i, words in enumerate([*texts, repeated, repeated + ["c"]])]
        want = groups(docs, size, percent)
        assert want[1] == 0 and want[5] == 4
        found = near_copies.group_near_copies(spark.createDataFrame(docs, "doc_id BIGINT, text STRING"), size, percent)
        assert {r.doc_id: r.component_id for r in found.collect()} == want


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(1, a), (1, a), (1, a), (2, f"{a} end"), (None, b), (None, b), (None, f"{b} end"), (1, c), (5, " "), (5, " ")]
    left = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert Counter((r.doc_id, r.text[:1]) for r in left) == {(1, "a"): 1, (None, "b"): 1, (1, "c"): 1, (5, " "): 2}


def test_near_copies_of_odd_documents(odd_docs):
    assert near_copies.group_near_copies(odd_docs).count() == odd_docs.count()
    assert near_copies.drop_near_copies(odd_docs.withColumn("salt", F.lit(1))).columns == ["doc_id", "text", "salt"]
    assert near_copies.group_near_copies(odd_docs.limit(0)).count() == 0


def test_common_phrases_make_no_candidates_of_unlike_documents(spark, monkeypatch):
    import random
    draw = random.Random(5)
    phrases = [" ".join(f"p{i}x{k}" for k in range(7)) for i in range(90)]
    docs = [(i, " ".join([f"w{i}x{k}" for k in range(40)] + draw.sample(phrases, 3))) for i in range(600)]
    edges, components = [], near_copies.components

    def watched(table):
        edges.append(table.count())
        return components(table)

    monkeypatch.setattr(near_copies, "components", watched)
    monkeypatch.setattr(near_copies, "SLOTS", 64)
    found = near_copies.group_near_copies(spark.createDataFrame(docs, "doc_id BIGINT, text STRING")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert edges[0] < 30
