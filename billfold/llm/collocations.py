"""Phrases whose words occur together far more often than their parts would by chance.

Only the longest windows are counted: each word with the words that lead it, padded
with nulls where its piece of text ends.  ROLLUP then sums the windows over ever
shorter prefixes, which gives the counts of all shorter phrases and of the words
without a pass over the texts for each length.

Windows are counted in each slab of texts first, and travel as one row for each first
word.  Words and pairs that start much of the corpus are split by the words after them.
Before the roll-up, windows and pairs too rare to be phrases are added up under the
prefix that they share, so that counts stay whole while few rows are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billfold.llm.words import slabs
from billfold.session import materialize

SLAB_BYTES = 4 << 20
ROWS = 20_000
# The commonest pairs and first words of this share of the texts are split into so many parts.
SPLIT, PARTS, SAMPLED = 200, 16, 0.02

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_WORD = ~(_BREAK | np.isin(np.arange(256), [*b" \t"]))

# ``windows`` has a line for each window: second word, third word (either may be missing), count.
PACKED = "lang STRING, first STRING, part INT, windows STRING"
COUNTED = "lang STRING, first STRING, second STRING, third STRING, n BIGINT"


class Windows:
    """The distinct windows of a slab of texts, as numbers of words in a dictionary (0: none)."""

    def __init__(self, slab, lang: np.ndarray):
        words = slab.spans(_WORD)
        letters = _LOWER[slab.data][_WORD[slab.data]]
        found = pa.LargeStringArray.from_buffers(
            len(words), pa.py_buffer(np.append(0, np.cumsum(words.end - words.start))), pa.py_buffer(letters)
        ).dictionary_encode()
        self.words = pa.concat_arrays([pa.array([""], pa.large_string()), found.dictionary])
        self.size = size = len(self.words)
        codes = np.append(found.indices.to_numpy().astype(np.int64) + 1, [0, 0])
        # Words i and i + 1 are neighbours if no break and no end of a text lies between them.
        breaks = np.searchsorted(np.flatnonzero(_BREAK[slab.data]), words.start)
        joined = np.append((breaks[1:] == breaks[:-1]) & (words.text[1:] == words.text[:-1]), [False, False])
        second = np.where(joined[:-1], codes[1:-1], 0)
        third = np.where(joined[:-1] & joined[1:], codes[2:], 0)
        pairs, which = np.unique((lang[words.text] * size + codes[:-2]) * size + second, return_inverse=True)
        keys, self.counts = np.unique(which * size + third, return_counts=True)
        which, self.third = np.divmod(keys, size)
        self.lead, self.second = np.divmod(pairs[which], size)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The dictionary's numbers of the given words; -1 if it lacks one."""
        return pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)

    def marks(self) -> np.ndarray:
        """A small number for each word of the dictionary that depends on its letters alone."""
        _, offsets, letters = self.words.buffers()
        offsets, letters = np.frombuffer(offsets, np.int64)[:self.size + 1], np.frombuffer(letters, np.uint8)
        ends = letters[np.maximum(offsets[1:] - 1, 0)].astype(np.int64)
        return (ends * 5 + letters[np.minimum(offsets[:-1], len(letters) - 1)] * 3 + np.diff(offsets)) % PARTS


def _slab_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Windows]]:
    for batch in batches:
        langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        for slab in slabs(batch["text"], SLAB_BYTES):
            if _WORD[slab.data].any():
                yield langs.dictionary, Windows(slab, codes[slab.first:])


def _common_pairs(docs: DataFrame) -> list[tuple[str, str]]:
    """The commonest pairs of neighbours in a sample of the texts.

    They only decide how the work is dealt out, never what is counted.
    """
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _slab_windows(batches):
            first, second = (found.words.take(pa.array(x)).cast(pa.string()) for x in (found.lead % found.size, found.second))
            yield pa.RecordBatch.from_arrays([first, second, pa.array(found.counts)], ["first", "second", "n"])

    counted = (docs.sample(SAMPLED, 1).mapInArrow(sampled, "first STRING, second STRING, n BIGINT")
               .groupBy("first", "second").agg(F.sum("n").alias("n")))
    return [(row["first"], row["second"]) for row in counted.orderBy(F.desc("n"), "first", "second").limit(SPLIT).collect()]


def window_counts(docs: DataFrame, least: int) -> DataFrame:
    """Counts of windows of up to three words by language: (lang, first, second, third, n).

    Windows and pairs that occur fewer than ``least`` times are summed under their shorter prefix.
    """
    docs = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    common = _common_pairs(docs)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, seconds = (pa.array([pair[i] for pair in common], pa.large_string()) for i in (0, 1))
        for langs, found in _slab_windows(batches):
            first, marks = found.lead % found.size, found.marks()
            often = found.numbers(firsts)
            pairs = (often * found.size + found.numbers(seconds))[often >= 0]
            part = np.where(np.isin(first, often), 1 + marks[found.second], 0)
            part = np.where(np.isin(first * found.size + found.second, pairs), 1 + PARTS + marks[found.third], part)
            keys = found.lead * (1 + 2 * PARTS) + part
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
            lines = pc.binary_join_element_wise(
                *(found.words.take(pa.array(x[order])) for x in (found.second, found.third)),
                pa.array(found.counts[order]).cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
            lines = pc.binary_join(pa.ListArray.from_arrays(np.append(starts, len(order)).astype(np.int32), lines.cast(pa.string())), "\n")
            lead = found.lead[order[starts]]
            made = pa.RecordBatch.from_arrays(
                [langs.take(pa.array(lead // found.size)).cast(pa.string()),
                 found.words.take(pa.array(lead % found.size)).cast(pa.string()),
                 pa.array(part[order[starts]], pa.int32()), lines], ["lang", "first", "part", "windows"])
            for start in range(0, len(made), ROWS):
                yield made.slice(start, ROWS)

    def summed(rows: pa.Table) -> list[pa.RecordBatch]:
        """Add up the windows of whole groups of rows."""
        rows = rows.combine_chunks()
        group = np.cumsum(_new_group(rows))
        lines = pc.split_pattern(rows["windows"].combine_chunks(), "\n")
        fields = pc.split_pattern(lines.flatten(), " ").flatten()
        at = np.arange(0, len(fields), 3)
        windows = pa.table({
            "group": group[lines.value_parent_indices().to_numpy()], "second": fields.take(pa.array(at)),
            "third": fields.take(pa.array(at + 1)), "n": fields.take(pa.array(at + 2)).cast(pa.int64())})
        windows = windows.group_by(["group", "second", "third"]).aggregate([("n", "sum")])
        n, group_of = windows["n_sum"].to_numpy(), windows["group"].to_numpy()
        texts = {x: windows[x].combine_chunks() for x in ("second", "third")}
        second = texts["second"].dictionary_encode()
        _, which = np.unique(group_of * len(second.dictionary) + second.indices.to_numpy(), return_inverse=True)
        first_row = np.flatnonzero(np.append(True, np.diff(group) > 0)) if len(group) else group
        # Windows of a common pair are spread over several groups, so its total is not known here.
        whole = rows["part"].to_numpy()[first_row][group_of - group[0]] <= PARTS
        rare = whole & (np.bincount(which, n)[which] < least)
        windows = pa.table({
            "group": group_of, "n": n, "second": pc.if_else(pa.array(rare), "", texts["second"]),
            "third": pc.if_else(pa.array(rare | (n < least)), "", texts["third"])})
        windows = windows.group_by(["group", "second", "third"]).aggregate([("n", "sum")])
        of = pa.array(first_row[windows["group"].to_numpy() - group[0]])
        texts = [windows[x].combine_chunks() for x in ("second", "third")]
        return pa.table([rows["lang"].take(of), rows["first"].take(of),
                         *(pc.if_else(pc.equal(x, ""), None, x) for x in texts), windows["n_sum"]],
                        ["lang", "first", "second", "third", "n"]).combine_chunks().to_batches()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up sorted rows, holding back the last group of each batch until it is whole."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            starts = np.flatnonzero(_new_group(pa.Table.from_batches([*held[-1:], batch]))[-len(batch):]) if len(batch) else []
            if len(starts) and (held or starts[-1]):
                yield from summed(pa.Table.from_batches([*held, batch.slice(0, starts[-1])]))
                held = []
            held.append(batch.slice(starts[-1]) if len(starts) else batch)
        if held:
            yield from summed(pa.Table.from_batches(held))

    dealt = docs.mapInArrow(packed, PACKED).repartition("lang", "first", "part").sortWithinPartitions("lang", "first", "part")
    return dealt.mapInArrow(merged, COUNTED).groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("n"))


def _new_group(rows: pa.Table) -> np.ndarray:
    """Flags of the rows whose language, first word or part differs from the row before."""
    new = np.ones(len(rows), bool)
    if len(rows) > 1:
        new[1:] = np.logical_or.reduce([
            pc.not_equal(rows[x].slice(1), rows[x].slice(0, len(rows) - 1)).to_numpy() for x in ("lang", "first", "part")])
    return new


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences of each language's words, and of its words and phrases found ``least`` times or more.

    One row for a phrase of ``size`` words; size 0 counts all words of the language.
    """
    levels = window_counts(docs, least).rollup("lang", "first", "second", "third").agg(
        F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    size = F.when(F.col("left_out") == 0, 3).when(F.col("left_out") == 1, 2).when(F.col("left_out") == 3, 1).otherwise(0)
    last = F.when(size == 3, F.col("third")).when(size == 2, F.col("second")).when(size == 1, F.col("first"))
    return levels.where((F.col("left_out") == 7) | ((F.col("left_out") < 7) & last.isNotNull() & (F.col("n") >= least))
                        ).select("lang", "first", "second", "third", "n", size.alias("size"))


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """Each language's strongest phrases of two and three words.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the parts before and
    after its weakest cut do, ``n`` the words of the language.  The score is a * a / (l * r)
    in millionths, rounded down, at the weakest cut; the first of equal cuts counts.  A phrase
    is left out if a longer one that contains it has ``covered_percent`` of its occurrences.

    A null text holds no words; a null language counts as ``und``.  Repeated rows count
    each time.  Equal scores are ordered by ``a``, then by the phrase's bytes.
    """
    counts = materialize(phrase_counts(docs, least))
    words = counts.where("size = 1").select("lang", F.col("first").alias("word"), F.col("n").alias("word_n"))
    pairs = counts.where("size = 2").select("lang", "first", "second", F.col("n").alias("a"))
    triples = counts.where("size = 3").select("lang", "first", "second", "third", F.col("n").alias("a"))

    def word(frame: DataFrame, column: str, name: str) -> DataFrame:
        return frame.join(words.select("lang", F.col("word").alias(column), F.col("word_n").alias(name)), ["lang", column])

    def pair(frame: DataFrame, first: str, second: str, name: str) -> DataFrame:
        return frame.join(pairs.select("lang", F.col("first").alias(first), F.col("second").alias(second),
                                       F.col("a").alias(name)), ["lang", first, second])

    def cut(l: str, r: str) -> Column:
        a, left, right = (F.col(x).cast("decimal(15,0)") for x in ("a", l, r))
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
        return F.struct(score.cast("bigint").alias("score"), F.col(l).alias("l"), F.col(r).alias("r"))

    inside = (triples.select("lang", "first", "second", "a")
              .unionAll(triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a"))
              .groupBy("lang", "first", "second").agg(F.max("a").alias("longer")))
    short = (word(word(pairs, "first", "l1"), "second", "r1").join(inside, ["lang", "first", "second"], "left")
             .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
             .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", cut("l1", "r1").alias("cut")))
    long = word(word(pair(pair(triples, "first", "second", "l2"), "second", "third", "r1"), "first", "l1"), "third", "r2")
    first, second = cut("l1", "r1"), cut("l2", "r2")
    long = long.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a",
                       F.when(second["score"] < first["score"], second).otherwise(first).alias("cut"))
    ranked = (short.unionAll(long).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
              .where(F.col("rank") <= most))
    totals = counts.where("size = 0").select("lang", "n")
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of a folder's documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))


# The same result in DuckDB's SQL, with the default parameters.
STRONGEST_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
words AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces),
phrases AS (
    SELECT lang, unnest(list_transform(range(1, len(w) - size + 2), lambda i: w[i:i + size - 1])) AS p
    FROM words, (VALUES (1), (2), (3)) AS sizes(size) WHERE len(w) >= size),
f AS (SELECT lang, p, count(*) AS a FROM phrases GROUP BY ALL),
candidates AS (SELECT * FROM f WHERE len(p) > 1 AND a >= 10),
cuts AS (
    SELECT c.lang, c.p, c.a, k, l.a AS l, r.a AS r, (1000000::HUGEINT * c.a * c.a) // (l.a::HUGEINT * r.a) AS score
    FROM candidates c, (VALUES (1), (2)) AS ks(k)
    JOIN f l ON l.lang = c.lang AND l.p = c.p[1:k] JOIN f r ON r.lang = c.lang AND r.p = c.p[k + 1:]
    WHERE k < len(c.p)),
weakest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, k) = 1),
inside AS (
    SELECT lang, p[1:2] AS p, a FROM candidates WHERE len(p) = 3
    UNION ALL SELECT lang, p[2:3], a FROM candidates WHERE len(p) = 3),
kept AS (
    SELECT * FROM weakest w
    WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE i.lang = w.lang AND i.p = w.p AND 100 * i.a >= 50 * w.a)),
ranked AS (
    SELECT *, array_to_string(p, ' ') AS phrase,
           row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(p, ' ')) AS rank
    FROM kept)
SELECT lang, rank, phrase, a, l, r, (SELECT sum(a)::BIGINT FROM f WHERE f.lang = ranked.lang AND len(p) = 1) AS n,
       score::BIGINT AS score
FROM ranked WHERE rank <= 2000
"""
