"""Allow or block web addresses by rules, and by how the addresses under the rules are written.

Addresses that a rule decides train two Markov models of their characters, one for
allowed and one for blocked ones.  An address that no rule fits is judged by the
difference of its log-likelihoods under the two, for each character.  The least
difference that is allowed is the one that best separates the addresses under the rules.

Contexts have up to ``ORDER`` bytes.  Each shorter context smooths the next longer one, by
the number of different bytes seen after it, so rare contexts fall back on shorter ones.
Counts are kept by run of bytes in tables of their own and joined; no model has to fit a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from billfold.session import materialize

ORDER = 4
# Differences are counted in steps of 1/1000 and cut off at +-8, so there are few to choose from.
STEPS, FARTHEST = 1000, 8

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path of an address; both empty without ``://`` or address."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def decided_by(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does.

    A rule ``example.com/en/`` fits the host and its subdomains, where the path starts with ``/en/``.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


@F.arrow_udf(ArrayType(LongType()))
def _runs(texts: pa.Array) -> pa.Array:
    """Each byte of a text, and its end, with the ``ORDER`` bytes before it, as one integer."""
    data = [t.as_py().encode() for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data)) + 1
    flat = np.frombuffer(b"".join(bytes(ORDER) + x + b"\0" for x in data), np.uint8).astype(np.int64)
    runs = sum(flat[i:len(flat) - ORDER + i] << (8 * (ORDER - i)) for i in range(ORDER + 1))
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.arange(len(data)) * ORDER, sizes)
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), runs[at])


def _differences(runs: DataFrame) -> DataFrame:
    """For each run of bytes the log-likelihood difference of its last byte, in millionths.

    ``runs`` has the runs with their number of times in allowed and in blocked addresses.  ``open`` holds
    for addresses without a rule.  ``allow`` and ``block`` hold for those that were counted: as if
    the byte in question had not been, or the models would know them by heart.
    """
    kinds = ("allow", "block")
    levels = [runs]
    for size in range(ORDER, 0, -1):
        shorter = F.col("run").bitwiseAND((1 << (8 * size)) - 1)
        levels.append(levels[-1].groupBy(shorter.alias("run")).agg(*(F.sum(k).alias(k) for k in kinds)))
    model = None
    for size, level in enumerate(reversed(levels)):
        context = F.shiftright("run", 8)
        # A context has at most 256 runs, one for each byte after it.
        after = (level.groupBy(context.alias("context"))
                 .agg(*(F.sum(k).alias(f"{k}_all") for k in kinds), *(F.count_if(F.col(k) > 0).alias(f"{k}_kinds") for k in kinds)))
        joined = level.withColumn("context", context).join(after, "context")
        if model is None:
            joined = joined.select("*", *(F.lit(1 / 256).alias(f"{k}_{p}") for k in kinds for p in ("p", "less")))
        else:
            joined = joined.withColumn("shorter", F.col("run").bitwiseAND((1 << (8 * size)) - 1)).join(model, "shorter")

        def smoothed(kind: str, less: int) -> Column:
            own = F.when(F.col(kind) > 0, less).otherwise(0)
            count, total = F.col(kind) - own, F.col(f"{kind}_all") - own
            different = F.col(f"{kind}_kinds") - F.when(F.col(kind) == own, own).otherwise(0)
            lower = F.col(f"{kind}_{'less' if less else 'p'}")
            return F.when(total > 0, (count + different * lower) / (total + different)).otherwise(lower)

        model = joined.select(F.col("run").alias("shorter"), *(
            smoothed(k, less).alias(f"{k}_{name}") for k in kinds for less, name in ((0, "p"), (1, "less"))))

    def difference(allow: str, block: str) -> Column:
        return F.round(1_000_000 * (F.log(allow) - F.log(block))).cast("bigint")

    return model.select(F.col("shorter").alias("run"), difference("allow_p", "block_p").alias("open"),
                        difference("allow_less", "block_p").alias("allow"), difference("allow_p", "block_less").alias("block"))


def _least_allowed(scored: DataFrame) -> int:
    """The score from which on allowing errs least on addresses under rules, both verdicts weighing the same."""
    rows = (scored.where(F.col("known").isNotNull()).groupBy("score")
            .agg(F.sum(F.when(F.col("known") == "allow", F.col("n")).otherwise(0)).alias("allow"),
                 F.sum(F.when(F.col("known") == "block", F.col("n")).otherwise(0)).alias("block"))
            .orderBy("score").collect())  # at most 2 * STEPS * FARTHEST + 1 rows
    allow, block = (np.array([row[k] for row in rows], float) for k in ("allow", "block"))
    if not allow.sum() or not block.sum():
        return 0
    wrong = np.append(0, np.cumsum(allow)) / allow.sum() + 1 - np.append(0, np.cumsum(block)) / block.sum()
    at, scores = int(np.argmin(wrong)), [row["score"] for row in rows]
    # Halfway between the scores on both sides of the cut.
    return -(-(scores[max(at - 1, 0)] + scores[min(at, len(rows) - 1)]) // 2) + (at == len(rows))


def judge_addresses(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Host, path, rule and verdict of every page, in one row for each.

    A null address or one without ``://`` has an empty host and path; like any other without a
    rule it gets the models' verdict.  If the rules allow all or block all, a difference of 0 or more
    is allowed.  Only ``page_id`` and ``url`` are read.
    """
    host, path = host_and_path(F.col("url"))
    rule, known = decided_by(rules)
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).select("*", rule.alias("rule"), known.alias("known"))
    site = F.concat("host", "path").alias("site")
    sites = materialize(pages.groupBy(site, "known").agg(F.count("*").alias("n")))
    runs = sites.select("site", "known", "n", F.explode(_runs("site")).alias("run"))
    times = lambda verdict: F.sum(F.when(F.col("known") == verdict, F.col("n")).otherwise(0)).alias(verdict)
    model = _differences(materialize(runs.groupBy("run").agg(times("allow"), times("block"))))
    own = F.when(F.col("known") == "allow", F.col("allow")).when(F.col("known") == "block", F.col("block")).otherwise(F.col("open"))
    mean = F.sum(own) / F.count("*") / 1_000_000
    scored = materialize(
        runs.join(model, "run").groupBy("site", "known", "n")
        .agg(F.round(STEPS * F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), mean))).cast("int").alias("score")))
    least = _least_allowed(scored)
    judged = scored.where(F.col("known").isNull()).select(
        "site", "score", F.when(F.col("score") >= least, "allow").otherwise("block").alias("verdict"))
    by_rule = pages.where(F.col("known").isNotNull()).select(
        "page_id", "host", "path", "rule", F.col("known").alias("verdict"), F.lit(None).cast("int").alias("score"))
    by_model = (pages.where(F.col("known").isNull()).withColumn("site", site).join(judged, "site")
                .select("page_id", "host", "path", "rule", "verdict", "score"))
    return by_rule.unionAll(by_model)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of a folder of tables under the standing rules."""
    return judge_addresses(spark.read.parquet(f"{folder}/pages.parquet"), RULES)
