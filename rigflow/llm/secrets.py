"""Scan texts for leaked secrets.

Three patterns find secrets by their form: assignments to a telling name, cloud
access keys and long hexadecimal strings.  Secrets of no known form are found by
how random they look: two Markov models of character pairs, one learned from
known secrets and one from ordinary words, are compared on every long token.
Everything runs as Spark column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.spans import apart_from, find_spans, labelled
from rigflow.sources.tables import read_table

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."


def known_secrets(text: Column) -> dict[str, Column]:
    """Spans of the secrets that have a known form, by kind."""
    assigned = find_spans(text, ASSIGNMENT, text.rlike("[:=]") & text.rlike("(?i)passw|secret|token|api_?key"))
    return {
        "assign": F.filter(assigned, lambda x: F.length(F.regexp_extract(x["value"], ASSIGNMENT, 2)) >= 8),
        "access": find_spans(text, ACCESS_KEY, text.contains("AKIA")),
        "hex": find_spans(text, HEXADECIMAL, text.rlike(HEXADECIMAL)),
    }


def _place(char: Column) -> Column:
    """Place of a character in the alphabet; 0 for others."""
    return F.instr(F.lit(ALPHABET), char)


def _pair_counts(values: DataFrame) -> dict[tuple[int, int], int]:
    """How often each pair of neighbouring characters occurs in the distinct ``value``; at most the alphabet's square."""
    value = F.col("value")
    pairs = F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.struct(_place(F.substr(value, i, F.lit(1))).alias("a"), _place(F.substr(value, i + 1, F.lit(1))).alias("b")))
    rows = values.where(F.length(value) >= 2).distinct().select(F.inline(pairs)).groupBy("a", "b").count().collect()
    return {(a, b): n for a, b, n in rows}


def log_ratios(secrets: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio (secret to ordinary) of every pair of characters, from labelled values.

    Both tables have one column, ``value``; each distinct value counts once.
    Without examples a model holds every next character to be equally likely.
    """
    size = len(ALPHABET) + 1
    logs = []
    for counts in (_pair_counts(secrets), _pair_counts(ordinary)):
        row = [sum(counts.get((a, b), 0) for b in range(size)) for a in range(size)]
        logs.append([math.log((counts.get((a, b), 0) + 0.5) / (row[a] + 0.5 * size)) for a in range(size) for b in range(size)])
    return [s - o for s, o in zip(*logs, strict=True)]


def random_tokens(text: Column, ratios: list[float], threshold: float) -> Column:
    """Spans of long tokens with letters and digits whose mean log-likelihood ratio exceeds ``threshold``."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    size = len(ALPHABET) + 1

    def mean_ratio(value: Column) -> Column:
        pair = lambda i: _place(F.substr(value, i, F.lit(1))) * size + _place(F.substr(value, i + 1, F.lit(1))) + 1
        last = F.length(value) - 1
        return F.aggregate(F.sequence(F.lit(1), last), F.lit(0.0), lambda total, i: total + F.element_at(table, pair(i))) / last

    found = find_spans(text, LONG_TOKEN, text.rlike("[0-9]"))
    return F.filter(found, lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]") & (mean_ratio(x["value"]) > threshold))


def learn_ratios(docs: DataFrame) -> list[float]:
    """Character models from a column ``text``: known secrets of all texts against their other words."""
    known = known_secrets(F.col("text"))
    value = lambda x: F.when(x["value"].rlike(ASSIGNMENT), F.regexp_extract(x["value"], ASSIGNMENT, 2)).otherwise(x["value"])
    secrets = docs.select(F.explode(F.transform(F.concat(*known.values()), value)).alias("value"))
    ordinary = docs.select(F.explode(F.split("text", "[^A-Za-z0-9+/_=.-]+")).alias("value"))
    # What looks like a secret is no example of an ordinary word.
    ordinary = ordinary.where((F.length("value") >= 4) & ~F.col("value").rlike(f"{HEXADECIMAL}|AKIA|[0-9].*[0-9]"))
    return log_ratios(secrets, ordinary)


def scan(text: Column, ratios: list[float], threshold: float = 1.0) -> dict[str, Column]:
    """Spans by kind: those of known form, and ``random`` for tokens that only look random and overlap none of them."""
    known = known_secrets(text)
    return known | {"random": apart_from(random_tokens(text, ratios, threshold), F.concat(*known.values()))}


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans are replaced together."""
    done = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda seen, x: F.struct(
            F.greatest(seen["at"], x["end"]).alias("at"),
            F.when(x["start"] < seen["at"], seen["out"])
            .otherwise(F.concat(seen["out"], F.substr(text, seen["at"] + 1, x["start"] - seen["at"]), F.lit(mark)))
            .alias("out"),
        ),
        lambda seen: F.concat(seen["out"], F.substr(text, seen["at"] + 1)),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark, and ``n_chars``, if there, brought up to date.

    Every row stays, repeated ones too; NULL, empty and clean texts are unchanged.
    """
    kinds = scan(F.col("text"), learn_ratios(docs))
    found = docs.withColumn("__spans", F.concat(*kinds.values()))
    out = found.withColumn("text", redact(F.col("text"), F.col("__spans")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("__spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``base_sha256`` digests the spans of known form; ``spans`` also lists the random-looking tokens.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kinds = scan(F.col("text"), learn_ratios(docs))
    found = docs.select("doc_id", *(v.alias(k) for k, v in kinds.items()))
    known = {k: F.col(k) for k in ("assign", "access", "hex")}
    return found.select(
        "doc_id",
        *(F.size(v).cast("long").alias(f"n_{k}") for k, v in known.items()),
        F.sha2(labelled(known, by_start=True), 256).alias("base_sha256"),
        labelled(known | {"random": F.col("random")}, by_start=True).alias("spans"),
    )
