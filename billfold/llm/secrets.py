"""Find credentials in texts with Spark's own functions only.

Some secrets show by themselves: assignments to a telling name, cloud access keys, long
hexadecimal strings.  Others are a long random-looking string, or a user or client name,
which alone mean little.  These are reported only if their complement stands within the
same scope: a string near an access identifier or an endpoint, an identifier near a string.
A part never completes another that it overlaps: the path of a link is no secret of that
link's own endpoint.  Of an address with a login before its host, the endpoint is what
stands around the login, which so can be a secret of it.

No pattern matches across a match of its own kind, so a span's place follows from the
lengths of the matches and of the texts between them, summed up in order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billfold.session import materialize

VALUE = r"""["']?\x20*[:=]\x20*["']?"""
SCHEME = "(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)"
LOGIN = r"""[^\s"'<>/?#@]"""
# Kind, pattern, the fewest characters of its last group, and texts of which a match holds
# one in any case; the first three kinds stand alone.
KINDS = (
    ("assign", rf"(?i:password|passwd|secret|token|api_?key){VALUE}([A-Za-z0-9+/_.=-]+)", 12,
     ("passw", "secret", "token", "apikey", "api_key")),
    ("access", r"(AKIA[A-Z0-9]{14,})", 18, ("akia",)),
    ("hex", r"([0-9a-f]{16,})", 16, ()),
    ("secret", r"([A-Za-z0-9+/_-]{20,})", 20, ()),
    ("identifier", rf"(?i:client_?id|access_?key_?id|account_?id|user_?name|user|login){VALUE}([A-Za-z0-9@._-]+)", 4,
     ("client", "access", "account", "user", "login")),
    ("endpoint", rf"""(?=((?:{SCHEME}://|(?<=://{LOGIN}{{0,1000}})@)[^\s"'<>]+))(?:{SCHEME}:(?=//{LOGIN}*@)|[^\s"'<>]+)""", 10, ("://",)),
)
# A run that has digits and others has one beside the other somewhere.
MIXED = "[0-9][A-Za-z+/_-]|[A-Za-z+/_-][0-9]"
NAMES = [name for name, *_ in KINDS]
ALONE = 3
# Most characters between two parts of one credential.
SCOPE = 200
KEY = ["doc_id", "salt"]


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.doc_id) & a.salt.eqNullSafe(b.salt)


def _mixed_length(value: Column) -> Column:
    """The length of a string that has both digits and letters, else 0."""
    return F.when(value.rlike("[0-9]") & value.rlike("[A-Za-z]"), F.length(value)).otherwise(0)


def _matches(text: Column, number: int) -> Column:
    """Matches of one kind: their number in order, the characters before each since the last, and lengths."""
    name, pattern, _, hints = KINDS[number]
    regex = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, regex, F.lit(1)), F.length if name != "secret" else _mixed_length)
    rows = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("size"), values.alias("value")),
                       lambda m, i: F.struct(F.lit(number).alias("kind"), i.alias("i"), m["gap"].alias("gap"),
                                             m["size"].alias("size"), m["value"].alias("value")))
    if name == "secret":  # long words are common, mixed ones are not
        present = text.rlike(MIXED) & F.exists(F.regexp_extract_all(text, regex, F.lit(1)), lambda v: _mixed_length(v) > 0)
    else:
        present = reduce(or_, (F.col("lower").contains(h) for h in hints), F.lit(not hints)) & text.rlike(pattern)
    return F.when(present, rows).otherwise(F.array().cast(
        "array<struct<kind: int, i: int, gap: int, size: int, value: int>>"))


def find_parts(docs: DataFrame) -> DataFrame:
    """Every match in ``docs`` (doc_id, salt, text) as doc_id, salt, kind, start and end, in code points."""
    text = F.col("text")
    docs = docs.withColumn("lower", F.lower("text"))
    found = (docs.select(*KEY, F.explode(F.concat(*(_matches(text, k) for k in range(len(KINDS))))).alias("m"))
             .select(*KEY, "m.*").where("size is not null").distinct())
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy(*KEY, "kind").orderBy("i"))
    least = F.element_at(F.array(*(F.lit(n) for _, _, n, _ in KINDS)), F.col("kind") + 1)
    return (found.withColumn("end", end).where(F.col("value") >= least)
            .select(*KEY, "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def link_parts(parts: DataFrame) -> DataFrame:
    """The parts that stand alone, and weak ones with their complement in scope and no other finding over them."""
    names = {n: i for i, n in enumerate(NAMES)}
    role = (F.when(F.col("kind").isin(names["access"], names["identifier"]), "identifier")
            .when(F.col("kind") == names["endpoint"], "endpoint").otherwise("secret"))
    # The later of two parts in scope starts in a cell that both have.
    cells = F.sequence(F.floor(F.col("start") / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE))
    placed = parts.withColumns({"role": role, "near": F.explode(cells)})
    weak = placed.where(F.col("kind").isin(names["secret"], names["identifier"]))
    other = placed.select(*KEY, F.col("role").alias("part"), F.col("start").alias("at"), F.col("end").alias("until"), "near")
    in_scope = (other["at"] - weak.end).between(0, SCOPE) | (weak.start - other.until).between(0, SCOPE)
    complete = ((weak.role == "secret") & other.part.isin("identifier", "endpoint")) | ((weak.role == "identifier") & (other.part == "secret"))
    linked = weak.join(other, _same(weak, other) & (weak.near == other.near) & complete & in_scope,
                       "left_semi").select(*KEY, "kind", "start", "end").distinct()
    alone = parts.where(F.col("kind") < ALONE).select(*KEY, "kind", "start", "end")
    by_start, strong = Window.partitionBy(*KEY).orderBy("start"), F.col("kind") < ALONE
    before = F.max(F.when(strong, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(strong, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(-1)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return alone.unionByName(linked).withColumn("free", free).where(strong | F.col("free")).drop("free")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each text of ``docs`` (doc_id, salt, text) that has any: an array ``spans`` by start, then kind.

    ``reach`` is where the spans before one end.  Texts are told apart by doc_id and
    salt, a 64-bit hash of the text; rows that are stored twice give one row.
    """
    earlier = Window.partitionBy(*KEY).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = link_parts(materialize(find_parts(docs))).withColumn("reach", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return spans.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "reach"))).alias("spans"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("salt", F.xxhash64("text"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in column text replaced by ``mask``; other columns stay as they are."""
    keyed = docs.withColumn("_salt", F.xxhash64("text"))
    found = find_secrets(keyed.select("doc_id", F.col("_salt").alias("salt"), "text")).withColumnsRenamed(
        {"doc_id": "_doc_id", "salt": "_found_salt", "spans": "_spans"})
    both = keyed.join(found, keyed.doc_id.eqNullSafe(found._doc_id) & (keyed._salt == found._found_salt), "left")
    text = F.col("text")
    pieces = F.transform("_spans", lambda s: F.when(s["start"] >= s["reach"], F.concat(
        F.substring(text, s["reach"].cast("int") + 1, (s["start"] - s["reach"]).cast("int")), F.lit(mask))).otherwise(""))
    last = F.array_max(F.transform("_spans", lambda s: s["end"])).cast("int")
    masked = F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))
    return both.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(masked)).select(docs.columns)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text): counts by kind, and all spans as text.

    A span is written kind:start:end.  ``base_sha256`` digests those that stand alone,
    ``spans`` lists linked ones too.  A null text has none.
    """
    keyed = _keyed(docs.select("doc_id", "text"))
    rows, found = keyed.select(*KEY), find_secrets(keyed)
    spans = F.coalesce(found.spans, F.array().cast(found.schema["spans"].dataType))
    name = F.array(*map(F.lit, NAMES))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(name, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == NAMES.index(kind))).cast("bigint")
    return (rows.join(found, _same(rows, found), "left").select(rows.doc_id, spans.alias("all"))
            .select("doc_id", *(count(k).alias(f"n_{k}") for k in NAMES[:ALONE]),
                    F.sha2(written(F.filter("all", lambda s: s["kind"] < ALONE)), 256).alias("base_sha256"),
                    written(F.col("all")).alias("spans")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents of a folder of tables."""
    return scan_documents(spark.read.parquet(f"{folder}/documents.parquet"))
