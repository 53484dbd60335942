"""Status rules on hand-derived cases: stages and the flags that are 1 (all others 0)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigflow.functions import status as st
from rigflow.functions.text import platform_code, system_code

MEASURE_CASES = [
    ("SSUC", "", None, "7 - SSUC", {"pend"}),
    ("MSUC", "CANC", None, "6 - ELIMINADA", {"canc"}),
    ("MEDE MSUC", "", None, "5 - QUITADA/ENCERADA", {"quit"}),
    ("MSUC MREL", "", None, "5 - QUITADA/ENCERADA", {"canc"}),
    ("MEDE", "RECB", "77", "4 - MEDE - AG. QUITAR/ENCERRAR", {"pend"}),
    ("MEDA", "RECB", "77", "4 - ORDEM GERADA", {"pend"}),
    ("MEDA", "RECB", " ", "3 - TRIADA/GERAR ORDEM", {"pend"}),
    ("MEDA", "RECB", None, "Verificar", {"pend"}),
    ("MEDA", "INIT PH", None, "1 - RTI NOVA - AGUARD APROV PH", {"pend"}),
    ("MEDA", "XPHX", None, "2 - APROV PH/AGUARD LIB DA OP", {"pend"}),
    ("MSUC", None, None, "Verificar", set()),
    ("meda msuc", "", None, "5 - QUITADA/ENCERADA", {"quit"}),  # codes match whatever their case
]

# (system, user, order, closure date set, last-modified set, stage, flags that are 1)
NOTE_CASES = [
    ("MSEN MREL", "", None, True, False, "6 - ELIMINADA", {"canc"}),
    ("MSEN", "", None, True, False, "5 - QUITADA/ENCERRADA", {"canc"}),
    ("MSPR", "", "", False, False, "4 - ORDEM GERADA", {"pend", "inc2"}),
    ("MSPR", "SUSP", "77", False, False, "4 - ORDEM GERADA", {"pend", "inc3"}),
    ("MSPR", "IMED", None, False, True, "1 - AVALIAR/TRIAR NOTA", {"quit", "imed_pria"}),
    ("MSPR", "SUSP", None, False, False, "2 - SUSPENSA", {"pend", "susp"}),
    ("MSPR", "TRIA SUSP", None, False, False, "2 - SUSPENSA", {"pend", "inc1"}),
    ("MSPR", "TRIA LUPA", None, False, False, "3 - TRIADA/GERAR ORDEM", {"pend", "parada_ums"}),
    ("MSDI", "IMPD", None, False, False, "0 - AGUARD.LIB/APROV", {"pend", "impd"}),
    ("MSEN", None, None, True, False, "VERIFICAR", set()),
    (None, None, None, False, False, "VERIFICAR", {"pend"}),
]

ORDER_CASES = [
    ("", "", "1", "0 - Arquivamento SAP", set()),
    ("ABER", None, "1", "0 - Arquivamento SAP", set()),
    ("ABER", "", "1", "1 - Ordem Aberta", {"aber"}),
    ("ABER", "", None, "1 - Ordem Aberta", set()),
    ("LIB  CONF", "", "1", "4 - Ordem Conf.Final", {"lib_conf"}),
    ("LIB CONF", "", "1", "2 - Ordem Liberada", {"lib_conf"}),
    ("LIB  CNPA", "", "1", "3 - Ordem Conf.Parcial", {"lib_cnpa"}),
    ("LIB", "SCAN", "1", "2 - Ordem Liberada", {"lib"}),
    ("ENTE NEXE", "", "1", "6 - Ordem Eliminada/ Não Executada", {"ente"}),
    ("ENTE", "", "1", "5 - Ordem Encerrada tecnicamente", {"ente"}),
    ("ENCE", "", "1", "6 - Ordem Comercialmente", {"ence"}),
    ("XXXX", "", "1", "Verificar", set()),
    ("   ", "  ", "1", "0 - Arquivamento SAP", set()),
]


def test_measure_rules(spark):
    df = spark.createDataFrame([c[:3] for c in MEASURE_CASES], "s string, u string, o string")
    status = st.status_string("s", "u")
    flags = st.measure_flags(status)
    rows = df.select(st.measure_stage(status, F.col("o")).alias("stage"), *[v.alias(k) for k, v in flags.items()]).collect()
    for case, row in zip(MEASURE_CASES, rows):
        assert row["stage"] == case[3], case
        assert {k for k in flags if row[k] == 1} == case[4], case


def test_note_rules(spark):
    t = dt.datetime(2024, 1, 1)
    data = [(s, u, o, t if c else None, t if m else None) for s, u, o, c, m, _, _ in NOTE_CASES]
    df = spark.createDataFrame(data, "s string, u string, o string, c timestamp_ntz, m timestamp_ntz")
    status = st.status_string("s", "u")
    closed = st.note_closed_at(F.col("c"), F.col("m"))
    flags = st.note_flags(status, F.col("o"), closed)
    rows = df.select(st.note_stage(status, F.col("o")).alias("stage"), *[v.alias(k) for k, v in flags.items()]).collect()
    for case, row in zip(NOTE_CASES, rows):
        assert row["stage"] == case[5], case
        assert {k for k in flags if row[k] == 1} == case[6], case


def test_contingency_rule_order_wins_over_position(spark):
    df = spark.createDataFrame([("X", "CNTA CNTN"), ("CONT", ""), ("X", "")], "s string, u string")
    got = [r[0] for r in df.select(st.note_contingency(st.status_string("s", "u"))).collect()]
    assert got == ["Contingenciamento Não Necessário", "Contingenciado/Análise Cont", None]


def test_order_rules(spark):
    df = spark.createDataFrame([c[:3] for c in ORDER_CASES], "s string, u string, o string")
    status = st.status_string("s", "u")
    flags = st.order_flags(status, F.col("o"))
    rows = df.select(st.order_stage(status).alias("stage"), *[v.alias(k) for k, v in flags.items()]).collect()
    for case, row in zip(ORDER_CASES, rows):
        assert row["stage"] == case[3], case
        assert {k for k in flags if row[k] == 1} == case[4], case


@pytest.mark.parametrize("code,expected", [
    ("A", dt.datetime(2024, 1, 10, 8, 30)), ("BA", dt.datetime(2024, 1, 10, 8, 30)),
    ("B", dt.datetime(2024, 4, 9, 8, 30)), ("c", dt.datetime(2025, 1, 4, 8, 30)),
    ("D", dt.datetime(2025, 12, 30, 8, 30)), ("X", None), (None, None),
])
def test_due_dates(spark, code, expected):
    df = spark.createDataFrame([(code, dt.datetime(2024, 1, 10, 8, 30))], "code string, ph timestamp_ntz")
    assert df.select(st.measure_due_date(F.col("code"), F.col("ph"))).first()[0] == expected


def test_location_codes_and_closure(spark):
    df = spark.createDataFrame([("900001.5412.01",), ("900001",), (None,), ("",)], "loc string")
    got = [tuple(r) for r in df.select(platform_code("loc"), system_code("loc")).collect()]
    assert got == [("900001", "5412"), ("900001", "9000"), (None, None), ("", "")]
    d = spark.createDataFrame([(dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), None)], "m timestamp_ntz, c timestamp_ntz, e timestamp_ntz")
    assert d.select(st.measure_closed_at(F.col("m"), F.col("c"), F.col("e"))).first()[0] == dt.datetime(2024, 3, 1)
