"""URL filters: host and path rules first, then a logistic regression on character n-grams.

The regression is trained from a small labelled table and then written as
plain column expressions, so judging URLs needs no Python on the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
BUCKETS = 16384
MIN_BLOCK_SCORE = 0.5


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The url's host (A-Z lower-cased) and its path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Equally long rules go by their text.
    """
    dotted = F.concat(F.lit("."), host)
    fits = [
        F.when(
            F.endswith(dotted, F.lit("." + r.host)) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def gram_buckets(host: Column, path: Column) -> Column:
    """Hash buckets of the distinct character n-grams of host and path.

    Digits count as ``0``, and a mark on each side tells beginnings and ends;
    texts shorter than an n-gram make one.
    """
    marked = lambda part, sign: F.concat(F.lit(sign), F.regexp_replace(part, "[0-9]+", "0"), F.lit(sign))
    bucket = lambda text, i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(GRAM))), F.lit(BUCKETS)).cast("int")
    places = lambda text: F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
    texts = F.array(marked(host, "^"), marked(path, "|"))
    grams = F.transform(texts, lambda text: F.transform(places(text), lambda i: bucket(text, i)))
    return F.array_distinct(F.flatten(grams))


def train_weights(labelled: DataFrame, penalty: float = 0.01) -> tuple[list[float], float]:
    """Weight of each bucket and the constant, from a small table of ``url`` and ``blocked`` (0 or 1).

    Rows with a null are left out; without both labels every weight is 0.
    """
    rows = labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return [0.0] * BUCKETS, 0.0
    host, path = host_and_path(F.col("url"))
    grams = rows.select("label", host.alias("host"), path.alias("path")).select("label", gram_buckets(F.col("host"), F.col("path")).alias("buckets"))
    names = grams.withColumn("buckets", F.col("buckets").cast("array<string>"))
    counter = CountVectorizer(inputCol="buckets", outputCol="features", binary=True, minDF=1.0, vocabSize=BUCKETS).fit(names)
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=100).fit(counter.transform(names).select("label", "features"))
    weights = [0.0] * BUCKETS
    for bucket, weight in zip(counter.vocabulary, model.coefficients.toArray().tolist()):
        weights[int(bucket)] = weight
    return weights, float(model.intercept)


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and the regression's score (1: to block) of every row's ``url``.

    The longest fitting rule decides; where none fits, the score does.  A null
    url, or one without ``://``, has an empty host and path and is allowed.
    """
    weights, constant = train_weights(labelled)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")  # one constant of bounded size
    total = F.aggregate(gram_buckets(F.col("host"), F.col("path")), F.lit(constant), lambda sum_, i: sum_ + F.get(table, i))
    judged = parts.select(
        "*",
        longest_rule(F.col("host"), F.col("path"), rules).alias("decided"),
        F.when(F.col("host") == "", 0.0).otherwise(1 / (1 + F.exp(-total))).alias("score"),
    )
    by_score = F.when(F.col("score") >= MIN_BLOCK_SCORE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", by_score).alias("verdict"), "score")
