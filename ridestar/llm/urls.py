"""Filters web addresses by rules, and by boosted trees where no rule fits.

The trees see only how an address is written: its length, depth, digits,
entropy and parameters, and how often its suffix was blocked among labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.samples import even_sample

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (ASCII letters lower-cased) and the path of an address; both
    empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, else null.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains
    where the path starts with the rule's.
    """
    found = []
    for rule, verdict in sorted(rules, key=lambda r: len(r[0]), reverse=True):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    bits = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", -share(c) * F.log2(share(c))).otherwise(0.0))
    return F.when(n > 0, F.aggregate(bits, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def with_features(addresses: DataFrame) -> DataFrame:
    """Adds the lexical features to ``url``, ``host`` and ``path``, but for the suffix statistics."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return addresses.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": count(F.col("path"), "/[^/]"),
            "labels": count(F.col("host"), "[.]"),
            "digits": F.coalesce(F.try_divide(count(url, "[0-9]"), F.length(url)), F.lit(0.0)),
            "hyphens": count(F.col("host"), "-"),
            "entropy": _entropy(url),
            "parameters": count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[^&]+"),
        }
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], per_verdict: int = 10_000, trees: int = 10) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block)
    and ``block_probability`` of each row of ``pages`` (``page_id``, ``url``).

    A rule's verdict stands.  The addresses that rules fit are the labelled
    ones: gradient-boosted trees learn from about ``per_verdict`` of each verdict and
    judge the rest.  Where rules give no or only one verdict there is nothing to
    learn: the rest is allowed and has no probability.  Null addresses have
    an empty host and path and are judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = with_features(rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    labelled = rows.filter("found is not null").withColumn("label", (F.col("found.verdict") == "block").cast("double"))
    sample = even_sample(labelled, "label", per_verdict, key="page_id")
    by_suffix = {r["suffix"]: r["share"] for r in sample.groupBy("suffix").agg(F.avg("label").alias("share")).collect()}
    result = [F.col("page_id"), F.col("host"), F.col("path"), F.col("found.rule").alias("rule")]
    if len({r["label"] for r in sample.select("label").distinct().collect()}) < 2:
        verdict = F.coalesce("found.verdict", F.lit("allow"))
        return rows.select(*result, verdict.alias("verdict"), F.lit(None).cast("double").alias("block_probability"))

    known = F.lit(sum(by_suffix.values()) / len(by_suffix))
    for suffix, share in by_suffix.items():
        known = F.when(F.col("suffix") == suffix, share).otherwise(known)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    ready = lambda frame: assemble.transform(frame.withColumn("suffix_blocked", known))
    # Training passes over the sample many times: keep its few columns at hand.
    learned_from = ready(sample).select("features", "label").repartition(4).persist()
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=11, cacheNodeIds=False, checkpointInterval=-1).fit(learned_from)
    learned_from.unpersist()
    chance = vector_to_array("probability")[1]
    return model.transform(ready(rows)).select(
        *result,
        F.coalesce("found.verdict", F.when(chance > 0.5, "block").otherwise("allow")).alias("verdict"),
        chance.alias("block_probability"),
    )
