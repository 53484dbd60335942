"""Filter web pages by their URLs.

Rules of a host and a path decide first.  For the other URLs, gradient-boosted
trees judge how the address is written: its length and depth, shares of digits
and hyphens, entropy, parameters, and how often its host suffix was blocked.
The trees learn from the URLs that the rules have decided.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.columns import written
from rigflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: URLs that the trees learn from at most; which ones is decided by a hash of the URL.
TRAINING_ROWS = 50_000
TRAINING_TASKS = 16
FEATURES = ["length", "host_length", "labels", "depth", "digits", "hyphens", "entropy", "parameters", "suffix_blocked"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and all paths that begin as given, written ``host/path``."""

    verdict: str
    address: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.address.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


RULES = [
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for NULL or an address without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://" + pattern, 1), F.lit(""))
    return F.translate(part(r"([^/?#]*)"), _UPPER, _LOWER), part(r"[^/?#]*([^?#]*)")


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (with ``host``, ``path``) with the longest fitting rule and its verdict, both NULL if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.address), r.address)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.address).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return pages.withColumns({"rule": rule, "verdict": verdict})


def _entropy(text: Column) -> Column:
    """Bits per character."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.size(chars)
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / n
    return F.coalesce(F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))), F.lit(0.0))


def _suffix() -> Column:
    return F.element_at(F.split("host", r"\."), -1)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the features that need no training, and the host's ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, chars: (F.length(text) - F.length(F.translate(text, chars, ""))).cast("double")
    n = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "labels": count(F.col("host"), "."),
        "depth": count(F.col("path"), "/"),
        "digits": count(url, "0123456789") / n,
        "hyphens": count(F.col("host"), "-"),
        "entropy": _entropy(url),
        "parameters": count(url, "&=?"),
        "suffix": _suffix(),
    })


class UrlFilter:
    """Trees over ``FEATURES``, fitted on rows with ``url``, ``host``, ``path`` and ``verdict``.

    How often a host suffix was blocked is counted over ``counted`` (``host``,
    ``verdict``): all rows with a verdict, of which ``labelled`` may be a sample.
    """

    def __init__(self, labelled: DataFrame, counted: DataFrame | None = None, rounds: int = 15, depth: int = 4, prior_rows: float = 20.0):
        blocked = (F.col("verdict") == BLOCK).cast("double")
        share = labelled.agg(F.avg(blocked)).first()[0]
        self.share = 0.0 if share is None else share
        smoothed = (F.sum(blocked) + prior_rows * self.share) / (F.count("*") + prior_rows)
        rows = lexical_features(labelled)
        hosts = labelled if counted is None else counted
        self.suffixes = written(hosts.groupBy(_suffix().alias("suffix")).agg(smoothed.alias("suffix_blocked")), "url_suffixes")
        self.model = None
        if 0 < self.share < 1:
            vectors = self._vectors(rows).select("features", blocked.alias("label"))
            self.model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=5).fit(written(vectors, "url_training"))

    def _vectors(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(self.suffixes, "suffix", "left").fillna({"suffix_blocked": self.share})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``judged``: allow or block.  Had the labels only one verdict, every URL gets it (none: allow)."""
        if self.model is None:
            return urls.withColumn("judged", F.lit(BLOCK if self.share == 1 else ALLOW))
        scored = self.model.transform(self._vectors(lexical_features(urls)))
        return scored.withColumn("judged", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).select(*urls.columns, "judged")


def filter_urls(pages: DataFrame, key: str, rules: list[Rule], url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) of every row of ``pages``: the verdict is the rule's, else the trees'.

    NULL, empty and other addresses without ``://`` have an empty host and path and
    fit no rule.  Repeated rows each come back.  If the rules decide no URL at all,
    the others are allowed.
    """
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    ruled = apply_rules(rows, rules)
    decided = ruled.where("rule is not null")
    sample = decided.select("url", "host", "path", "verdict").orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS)
    judged = UrlFilter(written(sample.repartition(TRAINING_TASKS, "url"), "url_labels"), decided).judge(ruled)
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict."""
    return filter_urls(read_table(spark, tables_dir, "pages"), "page_id", RULES)
