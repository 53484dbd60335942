"""Find personal data in texts.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers
by their form.  These are the seeds for a search by context: the word that stands
before an identifier ("passport", "account") is a cue.  Cues and identifiers form
a graph in which trust spreads in rounds: a cue is trusted by the share of its
occurrences that lead to a believed identifier, and an identifier is believed as
its best cue is trusted.  Words before enough believed identifiers become cues in
turn, also where no seed follows them.  Trusted cues then mark identifiers of no
known form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.columns import written
from rigflow.llm.spans import apart_from, find_spans, labelled
from rigflow.sources.tables import read_table

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
SMALL_NUMBERS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Any other token with six digits or more close together.
IDENTIFIER = r"(?<![A-Za-z0-9._/-])(?=[A-Za-z._/-]{0,8}+[0-9](?:[A-Za-z._/-]{0,3}+[0-9]){5})[A-Za-z0-9](?:[._/-]?[A-Za-z0-9])*+"

KNOWN = ["email", "ip", "card", "phone"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds: every second digit from the right counts double, digit by digit."""
    right_to_left = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(right_to_left, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def known_data(text: Column) -> dict[str, Column]:
    """Spans of personal data that have a known form, by kind."""
    has_digit = text.rlike("[0-9]")
    cards = F.filter(find_spans(text, CARD, has_digit), lambda x: F.length(_digits(x["value"])).between(16, 19))
    return {
        "email": find_spans(text, EMAIL, text.contains("@")),
        "ip": F.filter(find_spans(text, IP, has_digit), lambda x: x["value"].rlike(SMALL_NUMBERS)),
        "card": F.filter(cards, lambda x: passes_luhn(_digits(x["value"]))),
        "phone": F.filter(find_spans(text, PHONE, text.contains("+")), lambda x: F.length(_digits(x["value"])).between(8, 15)),
    }


def with_cues(text: Column, spans: Column) -> Column:
    """The spans with ``cue``: the lower-case word before each, at most 40 characters back, else empty."""
    def cue(x: Column) -> Column:
        first = F.greatest(x["start"] - 40, F.lit(0))
        return F.lower(F.regexp_extract(F.substr(text, first + 1, x["start"] - first), r"(\p{L}+)[^\p{L}\n]*$", 1))

    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), cue(x).alias("cue")))


def trusted_cues(found: DataFrame, texts: DataFrame, rounds: int = 3, least_trust: float = 0.5, least_seeds: int = 3) -> DataFrame:
    """Cues (``cue``, ``trust``) that lead to personal data.

    ``found`` has ``cue``, ``value`` and ``known`` (true for seeds), one row for each
    identifier in the corpus; ``texts`` has the corpus's ``text``.  A word becomes a cue
    once it leads to ``least_seeds`` different values that are seeds or believed through
    other cues, so that copies of one text don't make a cue.  The search ends when
    ``rounds`` rounds in a row have brought no new cue.
    """
    edges = written(found.where("cue <> ''").groupBy("cue", "value", "known").agg(F.count("*").alias("n")), "cues")
    seeds = F.sum(F.when(F.col("known"), F.col("n")).otherwise(0))
    # A word before fewer different values can't become a cue in any round.
    possible = edges.groupBy("cue").agg(seeds.alias("seeds"), F.count_if("known").alias("different"), F.count("*").alias("values")).where(F.col("values") >= least_seeds)
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("cue")).groupBy("cue").agg(F.count("*").alias("uses"))
    possible = written(possible.join(words, "cue").select("cue", "seeds", "different", "uses"), "cues")
    unseen = edges.where("not known").select("cue", "value", "n")
    trust = possible.where(F.col("different") >= least_seeds).select("cue", (F.col("seeds") / F.col("uses")).alias("trust"))
    most, quiet = trust.count(), 0
    while most and quiet < rounds:
        belief = unseen.join(trust, "cue").groupBy("value").agg(F.max("trust").alias("belief"))
        gained = unseen.join(belief, "value").groupBy("cue").agg(F.sum(F.col("n") * F.col("belief")).alias("gained"), F.count_if(F.col("belief") >= least_trust).alias("believed"))
        led_to = F.col("different") + F.coalesce("believed", F.lit(0))
        score = (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("uses")
        trust = written(possible.join(gained, "cue", "left").where(led_to >= least_seeds).select("cue", F.least(score, F.lit(1.0)).alias("trust")), "cues")
        n = trust.count()
        most, quiet = max(most, n), 0 if n > most else quiet + 1
    return trust.where(F.col("trust") >= least_trust)


def personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the spans of personal data in each whole text.

    Adds ``email``, ``ip``, ``card``, ``phone`` (spans by form; a text's spans of two kinds
    may overlap) and ``context`` (identifiers after a trusted cue that overlap none
    of them).  One row comes back for each row of ``docs``; NULL and empty texts have no spans.
    """
    body = F.col("__text")
    rows = docs.select(*(F.col(c).alias(f"__{i}") for i, c in enumerate(keep)), F.monotonically_increasing_id().alias("__row"), F.col(text).alias("__text"))
    known = rows.withColumns(known_data(body))
    by_form = F.concat(*(F.col(k) for k in KNOWN))
    others = with_cues(body, apart_from(find_spans(body, IDENTIFIER, body.rlike("[0-9]")), by_form))
    found = written(known.select("*", with_cues(body, by_form).alias("__seeds"), others.alias("__others")).drop("__text"), "personal")

    seeds = found.select(F.inline("__seeds")).select("cue", "value", F.lit(True).alias("known"))
    unseen = found.select("__row", F.inline("__others"))
    cues = trusted_cues(seeds.unionByName(unseen.select("cue", "value", F.lit(False).alias("known"))), docs.select(F.col(text).alias("text")))
    marked = unseen.join(cues, "cue").groupBy("__row").agg(F.collect_list(F.struct("start", "end", "value")).alias("context"))
    return found.join(marked, "__row", "left").select(
        *(F.col(f"__{i}").alias(c) for i, c in enumerate(keep)), *KNOWN, F.coalesce("context", F.slice("email", 1, 0)).alias("context")
    )


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``base_sha256`` digests the spans of known form; ``spans`` also lists those found by context.
    """
    found = personal_data(read_table(spark, tables_dir, "documents"), ["doc_id"])
    known = {k: F.col(k) for k in KNOWN}
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in KNOWN),
        F.sha2(labelled(known, by_start=False), 256).alias("base_sha256"),
        labelled(known | {"context": F.col("context")}, by_start=False).alias("spans"),
    )
