"""Judge URLs: explicit rules first, then a classifier on the characters of host and path.

The classifier is a logistic regression on the character n-grams of a URL's host
and path, hashed into a fixed number of features, and is fitted on a small table
of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.columns import let
from streamkit.llm.url_labels import labelled_urls

FEATURES = 1 << 14
#: Lengths of the n-grams.
GRAMS = (3, 4, 5)
#: URLs that are at least this likely to be bad are blocked.
BLOCK_AT = 0.5


class Rule(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host with all its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


#: The rules in force.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ``A-Z`` lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; else null.

    ``rules`` become part of the query plan: a list that people keep by hand, of hundreds at most.
    """

    def choose(otherwise: Column, rule: Rule) -> Column:
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        return F.when(fits, found).otherwise(otherwise)

    nothing = F.lit(None).cast("struct<rule: string, verdict: string>")
    return reduce(choose, sorted(rules, key=lambda r: len(r.host + r.path)), nothing)


def _grams(host: Column, path: Column) -> Column:
    """The n-grams of host and path; ``^`` and ``$`` mark where each begins and ends, and all numbers are alike."""
    line = F.regexp_replace(F.concat(F.lit("^"), host, F.lit("$^"), path, F.lit("$")), "[0-9]+", "0")

    def grams(line: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(line) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substr(line, i, F.lit(n)))

    return let(line, lambda line: F.concat(*(grams(line, n) for n in GRAMS)))


def fit_urls(labelled: DataFrame, penalty: float = 1e-4) -> PipelineModel:
    """Fit the classifier on ``labelled``: ``url``, and ``bad`` as 1 or 0; rows with a null are left out.

    ``penalty`` weighs the squared coefficients against the fit.
    """
    url = F.col("url")
    rows = labelled.where("url is not null and bad is not null").select(_grams(host_of(url), path_of(url)).alias("grams"), F.col("bad").cast("double"))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(labelCol="bad", regParam=penalty, standardization=False, maxIter=100)
    return Pipeline(stages=[hashed, model]).fit(rows.coalesce(1))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_score`` in place of columns other than ``page_id``.

    The longest fitting rule decides; where none fits, ``rule`` is null and the
    classifier does.  ``pages`` needs ``page_id`` and ``url``; each row is
    judged, repeated or not.  A null url, or one without ``://``, has an empty
    host and path, which the classifier judges too.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(parts.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    scored = scored.withColumn("bad_score", F.get(vector_to_array("probability"), F.lit(1)))
    own = F.when(F.col("bad_score") >= BLOCK_AT, "block").otherwise("allow")
    ruled = scored.withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules))
    return ruled.select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", own).alias("verdict"), "bad_score"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the url of every stored page, by a classifier fitted on the library's own labelled URLs."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), fit_urls(labelled_urls(spark)))
