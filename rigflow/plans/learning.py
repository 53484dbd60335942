"""Learned views: cancellation and lateness probabilities, duplicate candidates, text topics.

Models are Spark ML pipelines, trained and applied as distributed jobs:
categorical fields are indexed and one-hot encoded, words are hashed, and a
regularised logistic regression estimates the probability.  Each model is
checked on a random held-out fifth of its training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigflow.functions.text import days_between, platform_code, strip_spaces, system_code
from rigflow.functions.versions import current_notes
from rigflow.operators.similarity import similar_pairs, word_sets
from rigflow.operators.topics import learn_topics, topic_terms, words_of
from rigflow.plans.analytics import measure_summary
from rigflow.plans.history import measure_text_assembled
from rigflow.plans.reports import notification_report
from rigflow.session import new_run_folder
from rigflow.sources.tables import Tables

SEED = 7
HOLDOUT = 0.2
TEXT_FEATURES = 1 << 12


def category_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Categorical fields as labelled text; NULL and blank become their own category."""
    return df.select(
        *[c for c in df.columns if c not in cols],
        *[
            F.when(F.col(c).isNull(), F.lit("(nulo)"))
            .when(F.trim(F.col(c)) == "", F.lit("(vazio)"))
            .otherwise(F.concat(F.lit("="), F.col(c).cast("string")))
            .alias(c)
            for c in cols
        ],
    )


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep"))
    stages.append(
        OneHotEncoder(inputCols=[f"{c}__i" for c in cols], outputCols=[f"{c}__v" for c in cols], handleInvalid="keep")
    )
    return stages


def classifier(categorical: list[str], numeric: list[str], text: str | None, label: str = "label") -> Pipeline:
    stages = _categorical(categorical)
    inputs = [f"{c}__v" for c in categorical] + numeric
    if text is not None:
        stages += [
            RegexTokenizer(inputCol=text, outputCol="__tokens", pattern=r"\s+", toLowercase=True),
            HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=TEXT_FEATURES),
        ]
        inputs.append("__tf")
    lr = LogisticRegression(labelCol=label, featuresCol="features", elasticNetParam=0.0, maxIter=50)
    stages += [VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"), lr]
    return Pipeline(stages=stages)


# Regularisation strengths tried; the strongest one is close to predicting the base rate.
REG_PARAMS = [0.003, 0.03, 0.3, 3.0]


def _fit_stored(pipeline: Pipeline, rows: DataFrame, params: dict, folder: str) -> PipelineModel:
    """Fit, write the model to ``folder`` and load it back.

    The loaded model carries only its parameters and coefficients, not the
    training summary (which holds the fitting session), so scoring tasks stay
    small and serialisable whatever else the session has run.
    """
    pipeline.fit(rows, params).write().overwrite().save(folder)
    return PipelineModel.load(folder)


def fit_selected(pipeline: Pipeline, train: DataFrame, label: str = "label") -> PipelineModel:
    """Pick the regularisation by log loss on a validation fifth of the training rows, then refit
    the chosen one on all training rows.

    The training rows are written once to a fresh folder under the checkpoint
    root, so the candidate fits read them back instead of recomputing their
    lineage each time; the models go to the same folder.
    """
    lr = pipeline.getStages()[-1]
    spark = train.sparkSession
    folder = new_run_folder(spark, "models")
    train.write.parquet(f"{folder}/train")
    train = spark.read.parquet(f"{folder}/train")
    fit_part, validation = train.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    losses = []
    for i, reg in enumerate(REG_PARAMS):
        model = _fit_stored(pipeline, fit_part, {lr.regParam: reg}, f"{folder}/candidate={i}")
        losses.append(log_loss(model.transform(validation), label))
    best = REG_PARAMS[min(range(len(REG_PARAMS)), key=lambda i: (losses[i] is None, losses[i] or 0.0))]
    return _fit_stored(pipeline, train, {lr.regParam: best}, f"{folder}/selected")


def probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


def log_loss(scored: DataFrame, label: str = "label", p: F.Column | None = None) -> float:
    p = probability(scored) if p is None else p
    eps = 1e-15
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col(label) * F.log(q) + (1 - F.col(label)) * F.log(1 - q))
    return scored.agg(F.avg(loss)).first()[0]


def holdout_report(train: DataFrame, pipeline: Pipeline) -> dict:
    """Fit on 80% of the training rows; log loss of the model and of the constant rate on the rest."""
    fit_part, held = train.randomSplit([1 - HOLDOUT, HOLDOUT], seed=SEED)
    model = fit_selected(pipeline, fit_part)
    rate = fit_part.agg(F.avg("label")).first()[0]
    scored = model.transform(held)
    return {
        "model": log_loss(scored),
        "baseline": log_loss(held, p=F.lit(float(rate))),
    }


# -------------------------------------------------------- note cancellation

NOTE_CATEGORICAL = ["tipo_nota", "cod_plat", "cod_sist", "tipo_intervencao", "campo_selecao", "gpm_nota", "centro_planejamento", "ct_responsavel"]


def note_features(notes: DataFrame) -> DataFrame:
    """Current non-ZR notes with their report flags and the allowed features."""
    cur = current_notes(notes)
    flags = notification_report(cur).select(F.col("nota_nr").alias("nota"), "pend", "canc", "status")
    feats = cur.select(
        "nota", "tipo_nota", platform_code("local_instalacao").alias("cod_plat"),
        system_code("local_instalacao").alias("cod_sist"), "tipo_intervencao", "campo_selecao",
        "gpm_nota", "centro_planejamento", "ct_responsavel", F.coalesce("texto_breve", F.lit("")).alias("texto_breve"),
    )
    return feats.join(flags, "nota")


def note_cancellation_training(notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = note_features(notes)
    train = rows.where((F.col("pend") == 0) & F.col("status").isNotNull()).withColumn("label", F.col("canc").cast("double"))
    return train, rows.where(F.col("pend") == 1)


def predict_note_cancellation(notes: DataFrame) -> DataFrame:
    """Cancellation probability of every open non-ZR note, learned from settled notes."""
    train, open_notes = note_cancellation_training(notes)
    train, open_notes = category_values(train, NOTE_CATEGORICAL), category_values(open_notes, NOTE_CATEGORICAL)
    model = fit_selected(classifier(NOTE_CATEGORICAL, [], "texto_breve"), train)
    return model.transform(open_notes).select("nota", probability(open_notes).alias("probabilidade"))


# --------------------------------------------------------- measure lateness

MEASURE_CATEGORICAL = ["codigo_code_medida", "codigo_catalogo_medida", "codigo_parceiro_responsavel", "cod_plat", "cod_sist"]


def measure_lateness_rows(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = summary.withColumn(
        "dias_ph_venc", F.coalesce(days_between("dt_venc", "dt_ph"), F.lit(0.0))
    )
    train = rows.where(F.col("dt_venc").isNotNull() & F.col("dt_encerramento").isNotNull()).withColumn(
        "label", F.when(F.col("dt_encerramento") > F.col("dt_venc"), 1.0).otherwise(0.0)
    )
    pending = rows.where((F.col("pend") == 1) & F.col("dt_venc").isNotNull())
    return train, pending


def predict_measure_overdue(summary: DataFrame) -> DataFrame:
    """Lateness probability of pending measures with a due date, learned from closed measures."""
    train, pending = measure_lateness_rows(summary)
    train, pending = category_values(train, MEASURE_CATEGORICAL), category_values(pending, MEASURE_CATEGORICAL)
    model = fit_selected(classifier(MEASURE_CATEGORICAL, ["dias_ph_venc"], None), train)
    return model.transform(pending).select("numero_objeto", probability(pending).alias("probabilidade"))


# ----------------------------------------------------------- similar texts

SIMILARITY_THRESHOLD = 0.8


def similar_notification_texts(notes: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Pairs of current notes on the same equipment whose short texts are nearly the same."""
    cur = current_notes(notes).select("nota", "equipamento", word_sets("texto_breve").alias("ws"))
    pairs = similar_pairs(cur, "nota", "equipamento", "ws", threshold)
    return pairs.select(
        F.col("id_a").alias("nota_a"), F.col("id_b").alias("nota_b"), F.col("grp").alias("equipamento"),
        F.col("sim").alias("similaridade"),
    )


# ------------------------------------------------------------------ topics

TOPICS = 8
TOP_TERMS = 6
BACKLOG_TOPICS = 10


def _stored_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents (``doc``, ``words`` and other columns), stored, and each different word of each document once."""
    path = new_run_folder(docs.sparkSession, "documents")
    docs.write.parquet(path)
    docs = docs.sparkSession.read.parquet(path)
    return docs, docs.select("doc", F.explode("words").alias("word"))


def notification_text_topics(notes: DataFrame, long_text: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Maintenance topics learned from note short texts and measure long texts.

    One row per document (a note, or a measure's text of one type): its topic, how
    surely it has it (0 to 1) and the topic's leading words.  Every word counts; a
    document without words has topic 0.
    """
    note_docs = current_notes(notes).select(
        F.lit("nota").alias("fonte"), F.col("nota").alias("documento"),
        F.lit(None).cast("string").alias("tipo_texto"), F.col("texto_breve").alias("texto"),
    )
    text_docs = measure_text_assembled(long_text).select(
        F.lit("medida").alias("fonte"), F.col("objeto").alias("documento"),
        F.col("telo_cd_tipo_texto").alias("tipo_texto"), "texto",
    )
    # A number stands for each document, since it goes with every word through the shuffles.
    docs, words = _stored_documents(note_docs.unionByName(text_docs).select(
        F.monotonically_increasing_id().alias("doc"), "fonte", "documento", "tipo_texto", words_of(F.col("texto")).alias("words")
    ))
    labels = learn_topics(words, topics)
    terms = topic_terms(words, labels, TOP_TERMS)
    named = labels.join(F.broadcast(terms), "topic", "left")
    return docs.drop("words").join(named, "doc", "left").select(
        "fonte", "documento", "tipo_texto", F.coalesce("topic", F.lit(0)).alias("topico"), F.coalesce("weight", F.lit(1.0)).alias("peso"),
        F.coalesce(F.array_join("terms", " "), F.lit("")).alias("termos"),
    )


def measure_text_topics_by_platform(summary: DataFrame, findings: DataFrame, topics: int = BACKLOG_TOPICS) -> DataFrame:
    """Pending measures per platform and topic, learned from their short text, long text and findings.

    Every platform with pending measures has a row for each topic, and one for topic
    0, measures without words.  ``posicao`` ranks a platform's topics by measures;
    ``termo`` names a topic, and ``n_com_termo`` counts the measures that hold it.
    """
    found = findings.groupBy(strip_spaces("acha_cd_objeto").alias("__obj")).agg(F.array_distinct(F.flatten(F.collect_list(words_of(F.col("acha_tx_descricao"))))).alias("found"))
    text = F.concat_ws(" ", "texto_breve_medida", "texto")
    docs = summary.where(F.col("pend") == 1).select("numero_objeto", "cod_plat", words_of(text).alias("words"), strip_spaces("numero_objeto").alias("__obj")).join(
        found, "__obj", "left"
    ).select(F.col("numero_objeto").alias("doc"), "cod_plat", F.array_union("words", F.coalesce("found", F.array().cast("array<string>"))).alias("words"))
    docs, words = _stored_documents(docs)
    labels = learn_topics(words, topics)
    names = topic_terms(words, labels, 1).select("topic", F.col("terms")[0].alias("termo"))
    placed = docs.join(labels, "doc", "left").join(F.broadcast(names), "topic", "left").groupBy("cod_plat", F.coalesce("topic", F.lit(0)).alias("topico")).agg(
        F.count(F.lit(1)).alias("n_medidas"), F.count_if(F.array_contains("words", F.col("termo"))).alias("n_com_termo")
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(topics))).alias("topico")
    zeros = placed.select("cod_plat").distinct().select("cod_plat", every, F.lit(0).alias("n_medidas"), F.lit(0).alias("n_com_termo"))
    filled = placed.unionByName(zeros).groupBy("cod_plat", "topico").agg(F.sum("n_medidas").alias("n_medidas"), F.sum("n_com_termo").alias("n_com_termo"))
    rank = F.row_number().over(Window.partitionBy("cod_plat").orderBy(F.col("topico") == 0, F.desc("n_medidas"), "topico"))
    return filled.join(F.broadcast(names.withColumnRenamed("topic", "topico")), "topico", "left").select(
        "cod_plat", "topico", F.when(F.col("topico") > 0, rank).alias("posicao"), "termo", "n_medidas", "n_com_termo",
        F.sum("n_medidas").over(Window.partitionBy("cod_plat")).alias("n_pendentes"),
    )


# ------------------------------------------------------------ entry points

def run_predict_note_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_note_cancellation(Tables(spark, tables_dir).notifications)


def run_predict_measure_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return predict_measure_overdue(measure_summary(t.notifications, t.measures, t.status_history, None))


def run_similar_notification_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_notification_texts(Tables(spark, tables_dir).notifications)


def run_notification_text_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notification_text_topics(t.notifications, t.long_text)


def run_measure_text_topics_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    summary = measure_summary(t.notifications, t.measures, t.status_history, t.long_text)
    return measure_text_topics_by_platform(summary, t.measure_findings)
