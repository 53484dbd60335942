"""Topics of short texts, learned from which words occur together.

Each topic starts from a word that is frequent but not everywhere, in texts that no
earlier topic's word covers.  Then texts are given the topic whose words fit them
best, and the topics' word counts are taken anew, a few times over.  Words and their
counts stay in distributed tables; only a number per topic reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigflow.session import new_run_folder

#: Words that may start a topic.
STARTERS = 300
#: Times that texts are given topics anew.
ROUNDS = 3
#: Occurrences that every word has in every topic from the outset.
SMOOTHING = 0.05


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The different words of a text in lower case: runs of letters or digits, accents kept."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def _first_labels(words: DataFrame, topics: int) -> DataFrame:
    """The texts that hold a starting word, each with the topic of the first one that it holds."""
    n_docs = words.agg(F.count_distinct("doc")).first()[0]
    # Squared, so that words in about an eighth of the texts count most.
    value = F.pow(F.log(F.lit(float(max(n_docs, 1))) / F.col("n")), 2).alias("value")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("word", "n", value)
    starters = counts.orderBy(F.desc(F.col("n") * F.col("value")), "word").limit(STARTERS)
    # At most STARTERS words a text.
    held = _stored(words.join(F.broadcast(starters), "word").groupBy("doc").agg(F.collect_list(F.struct("word", "value")).alias("held")), "topic_starters")
    texts = held.select("doc", F.transform("held", lambda x: x["word"]).alias("words"), "held")
    chosen: list[str] = []
    while len(chosen) < topics:
        left = texts.where(~F.arrays_overlap("words", F.array(*map(F.lit, chosen)))) if chosen else texts
        best = left.select(F.inline("held")).groupBy("word").agg(F.sum("value").alias("gain")).orderBy(F.desc("gain"), "word").first()
        if best is None:
            break
        chosen.append(best["word"])
    topic = F.coalesce(*[F.when(F.array_contains("words", w), k + 1) for k, w in enumerate(chosen)], F.lit(None).cast("int"))
    return texts.select("doc", topic.alias("topic")).where("topic is not null")


def learn_topics(words: DataFrame, topics: int, rounds: int = ROUNDS) -> DataFrame:
    """A topic from 1 to ``topics`` for every text with words, and its ``weight``, how surely (0 to 1).

    ``words`` holds each different ``word`` of each ``doc`` once, and should be stored.
    """
    labels = _stored(_first_labels(words, topics), "topic_labels")
    numbers = range(1, topics + 1)
    for _ in range(rounds):
        counts = _stored(
            words.join(labels, "doc", "left").groupBy("word").agg(*[F.count_if(F.col("topic") == t).alias(f"t{t}") for t in numbers]), "topic_words"
        )
        n_words, *totals = counts.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(f"t{t}"), F.lit(0)) for t in numbers]).first()
        fit = [F.log((F.col(f"t{t}") + SMOOTHING) / F.lit(total + SMOOTHING * max(n_words, 1))).alias(f"f{t}") for t, total in zip(numbers, totals)]
        scores = F.array(*[F.sum(f"f{t}") for t in numbers])  # all topics are as likely beforehand, or the largest would take the short texts
        fitted = words.join(counts.select("word", *fit), "word").groupBy("doc").agg(scores.alias("scores"))
        best = F.array_max("scores")
        weight = 1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.array_max("scores")))
        labels = _stored(fitted.select("doc", F.array_position("scores", best).cast("int").alias("topic"), weight.alias("weight")), "topic_labels")
    return labels


def topic_terms(words: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` words that name each topic, best first: those that most more of its texts hold than twice their share of all texts would make."""
    total = labels.count()
    sizes = labels.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    within = words.join(labels, "doc").groupBy("word", "topic").agg(F.count(F.lit(1)).alias("n"))
    overall = within.groupBy("word").agg(F.sum("n").alias("all"))
    surplus = F.col("n") - 2 * F.col("size") * F.col("all") / F.lit(float(max(total, 1)))
    rated = within.join(overall, "word").join(F.broadcast(sizes), "topic").select("topic", F.struct((-surplus).alias("order"), "word").alias("rated"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy("rated"))
    picked = rated.withColumn("place", place).where(F.col("place") <= n).groupBy("topic").agg(F.sort_array(F.collect_list("rated")).alias("rated"))
    return picked.select("topic", F.transform("rated", lambda x: x["word"]).alias("terms"))
