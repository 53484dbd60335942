"""Approximate and learned queries checked against exact answers and held-out accuracy."""

import random
import re
import pytest
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rigflow.operators import topics
from rigflow.plans import analytics, learning
from rigflow.sources.tables import Tables


def test_cancellation_model_beats_constant_rate(spark, sf001):
    train, _ = learning.note_cancellation_training(Tables(spark, sf001).notifications)
    train = learning.category_values(train, learning.NOTE_CATEGORICAL)
    report = learning.holdout_report(train, learning.classifier(learning.NOTE_CATEGORICAL, [], "texto_breve"))
    assert report["model"] <= report["baseline"] + 0.01
    scored = learning.run_predict_note_cancellation(spark, sf001)
    assert scored.where((F.col("probabilidade") < 0) | (F.col("probabilidade") > 1)).count() == 0
    assert scored.count() == scored.select("nota").distinct().count()


def test_lateness_model_beats_constant_rate(spark, sf001):
    t = Tables(spark, sf001)
    summary = analytics.measure_summary(t.notifications, t.measures, t.status_history, None)
    train, _ = learning.measure_lateness_rows(summary)
    train = learning.category_values(train, learning.MEASURE_CATEGORICAL)
    report = learning.holdout_report(train, learning.classifier(learning.MEASURE_CATEGORICAL, ["dias_ph_venc"], None))
    assert report["model"] <= report["baseline"] + 0.01


def test_topics_cover_documents(spark, sf001):
    rows = learning.run_notification_text_topics(spark, sf001).collect()
    assert all(0 <= r["topico"] <= learning.TOPICS and 0 <= r["peso"] <= 1 and (r["topico"] == 0) != bool(r["termos"]) for r in rows)
    assert len({(r["fonte"], r["documento"], r["tipo_texto"]) for r in rows}) == len(rows)
    t = Tables(spark, sf001)
    texts = t.long_text.select(F.translate("telo_cd_objeto", " ", ""), "telo_cd_tipo_texto").distinct().count()
    assert len(rows) == t.notifications.select("nota").distinct().count() + texts
    sizes = Counter(r["topico"] for r in rows)
    assert max(sizes.values()) < len(rows) / 2


def test_topics_of_made_up_themes_are_found(spark):
    """Texts made up from the words of four themes and some that all share."""
    rng = random.Random(1)
    themes = [[f"tema{t}x{k}" for k in range(12)] for t in range(4)]
    common = ["bomba", "linha", "motor", "reparo", "inspecionar"]
    rows = [(i, w) for i in range(800) for w in {*rng.sample(themes[i % 4], 4), *rng.sample(common, 2)}]
    words = spark.createDataFrame(rows, "doc int, word string")
    labels = topics.learn_topics(words, 4)
    found = Counter((r["doc"] % 4, r["topic"]) for r in labels.collect())
    assert sum(found.values()) == 800
    assert sum(max(n for (t, _), n in found.items() if t == theme) for theme in range(4)) > 780
    terms = {r["topic"]: r["terms"] for r in topics.topic_terms(words, labels, 3).collect()}
    assert len(terms) == 4 and all(w.startswith("tema") for ws in terms.values() for w in ws)


def test_pending_measures_by_topic(spark, sf001):
    rows = learning.run_measure_text_topics_by_platform(spark, sf001).collect()
    t = Tables(spark, sf001)
    docs = analytics.measure_summary(t.notifications, t.measures, t.status_history, t.long_text).where("pend = 1")
    pending = Counter(r[0] for r in docs.select("cod_plat").collect())
    by_platform = defaultdict(list)
    for r in rows:
        by_platform[r["cod_plat"]].append(r)
    assert set(by_platform) == set(pending)
    for plat, found in by_platform.items():
        assert sorted(r["topico"] for r in found) == list(range(11))
        assert sum(r["n_medidas"] for r in found) == pending[plat] == found[0]["n_pendentes"]
        ranked = sorted((r for r in found if r["topico"]), key=lambda r: (-r["n_medidas"], r["topico"]))
        assert [r["posicao"] for r in ranked] == list(range(1, 11))
    # The terms are at least twice as common in their topics as among all measures.
    held = docs.select("numero_objeto", F.translate("numero_objeto", " ", "").alias("o"), F.concat_ws(" ", "texto_breve_medida", "texto").alias("text"))
    notes = t.measure_findings.groupBy(F.translate("acha_cd_objeto", " ", "").alias("o")).agg(F.concat_ws(" ", F.collect_list("acha_tx_descricao")).alias("more"))
    texts = [set(re.findall(r"[^\W_]+", f"{r.text} {r.more or ''}".lower())) for r in held.join(notes, "o", "left").collect()]
    texts = [x for x in texts if x]
    sizes, terms = Counter(), {r["topico"]: r["termo"] for r in rows if r["termo"]}
    for r in rows:
        sizes[r["topico"]] += r["n_medidas"]
    by_chance = sum(sizes[k] * sum(w in x for x in texts) / len(texts) for k, w in terms.items())
    assert sum(r["n_com_termo"] for r in rows) >= 2 * by_chance > 0


def test_topic_documents_go_by_number(spark, sf001, monkeypatch):
    """A document's keys would go with every word through the shuffles."""
    class Given(Exception):
        pass

    def learn(words, topics):
        raise Given(dict(words.dtypes)["doc"])

    monkeypatch.setattr(learning, "learn_topics", learn)
    with pytest.raises(Given, match="bigint"):
        learning.run_notification_text_topics(spark, sf001)
