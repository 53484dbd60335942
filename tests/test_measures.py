"""Measure report, summary and backlog on small tables made up here, with results worked out by hand."""

import datetime as dt

import pytest

from rigflow.plans.analytics import measure_backlog_by_platform_stage, measure_summary
from rigflow.plans.reports import measure_detail, measure_report, notification_report, work_order_report

PH, DONE, LATER = dt.datetime(2024, 1, 10, 8), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    def frame(name, rows):
        schema = spark.read.parquet(f"{odd_dir}/{name}.parquet").schema
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    note = lambda nota, kind, place: {"nota": nota, "tipo_nota": kind, "local_instalacao": place, "status_sistema": "MSPR",
                                      "status_usuario": None, "data_criacao": PH, "data_hora_atualizacao_ods": PH}

    def measure(nota, obj, system, user, code, order=None):
        return {"numero_nota": nota, "numero_objeto": obj, "texto_status_sistema": system, "texto_status_usuario": user,
                "codigo_code_medida": code, "numero_ordem_manuntecao": order, "numero_medida": "1", "numero_interno_medida": "1",
                "numero_interno_parte": " 2 ", "texto_breve_medida": " valve ", "data_criacao": PH, "data_hora_atualizacao_ods": PH}

    change = lambda obj, n, code, at, inactive=None: {
        "hiso_cd_objeto": obj, "hiso_qn_modificacao_status": n, "hiso_tx_breve_status": code, "hiso_dt_modificacao_status": at,
        "hiso_in_status_inativo": inactive, "hiso_df_atualizacao_ods": LATER}
    line = lambda obj, n, text: {"telo_cd_objeto": obj, "telo_cd_tipo_texto": "LTXT", "telo_qn_linha": n, "telo_tx_linha": text,
                                 "telo_df_atualizacao_ods": LATER}
    return {
        "notes": frame("notifications", [note("N1", "ZR", "900001.5412.01"), note("N2", "ZR", "900002"), note("N3", "Z1", "900001.5412")]),
        "measures": frame("measures", [
            measure("N1", "QM1", "MSUC", "", "B"),
            measure("N1", "QM2", "MEDA", "RECB", "A", "77"),
            measure("N1", "QM3", "MEDA", "elim", "X"),
            measure("N1", "QM4", None, "INIT", None),
            measure("N3", "QM5", "MSUC", "", "A"),
        ]),
        "history": frame("status_history", [
            change("QM1", 1, "PH", PH), change("QM1", 2, "MSUC", DONE), change("QM1", 3, "MSUC", LATER, "X"),
            change("QM2", 1, "PH", PH), change("QM3", 1, "ELIM", LATER),
        ]),
        "text": frame("long_text", [line("QM1", 1, " leak "), line("QM1", 2, "fixed")]),
    }


#: object: stage, due date, pending, settled, cancelled, closure date
EXPECTED = {
    "QM1": ("5 - QUITADA/ENCERADA", dt.datetime(2024, 4, 9, 8), 0, 1, 0, DONE),
    "QM2": ("4 - ORDEM GERADA", PH, 1, 0, 0, None),
    "QM3": ("6 - ELIMINADA", None, 0, 0, 1, LATER),
    "QM4": ("Verificar", None, 0, 0, 0, None),
}
RULES = ["sit_medida", "dt_venc", "pend", "quit", "canc", "dt_encerramento"]


def test_report_has_a_row_for_every_text_line_and_empty_note(tables):
    detail = measure_detail(tables["notes"], tables["measures"], tables["text"], tables["history"])
    rows = measure_report(detail, carry=("medida_numero_objeto",)).collect()
    got = sorted((r["medida_numero_objeto"] or "", r["nota_nr"], r["descricao"], r["cod_plat"], r["cod_sist"], *[r[c] for c in RULES]) for r in rows)
    place = ("900001", "5412")
    assert got == [
        ("", "--", "Med:  ", "900002", "9000", "Verificar", None, 0, 0, 0, None),
        ("QM1", "N1-2-1", "Med: valve fixed", *place, *EXPECTED["QM1"]),
        ("QM1", "N1-2-1", "Med: valve leak", *place, *EXPECTED["QM1"]),
        *[(obj, "N1-2-1", "Med: valve ", *place, *EXPECTED[obj]) for obj in ("QM2", "QM3", "QM4")],
    ]


def test_summary_has_one_row_per_measure(tables):
    rows = measure_summary(tables["notes"], tables["measures"], tables["history"], tables["text"]).collect()
    assert {r["numero_objeto"]: tuple(r[c] for c in RULES) for r in rows} == EXPECTED and len(rows) == 4
    texts = {r["numero_objeto"]: r["texto"] for r in rows}
    assert "leak" in texts["QM1"] and "fixed" in texts["QM1"] and texts["QM2"] is None


def test_backlog_counts_each_measure_once(tables):
    repeated = tables["measures"].union(tables["measures"])
    got = sorted(map(tuple, measure_backlog_by_platform_stage(tables["notes"], repeated).collect()))
    assert got == [
        ("900001", "4 - ORDEM GERADA", 1, 1, 0, 0), ("900001", "5 - QUITADA/ENCERADA", 1, 0, 1, 0),
        ("900001", "6 - ELIMINADA", 1, 0, 0, 1), ("900001", "Verificar", 1, 0, 0, 0),
    ]


def made_row(spark, odd_dir, table, **values):
    schema = spark.read.parquet(f"{odd_dir}/{table}.parquet").schema
    return spark.createDataFrame([tuple(values.get(c) for c in schema.fieldNames())], schema)


def test_notification_report_of_one_note(spark, odd_dir):
    """A triaged note that waits for a shutdown; its group is unknown, so the responsible's code is too."""
    note = dict(
        nota="N9", tipo_nota="z1 ", texto_breve="pump", status_sistema="MSPR", status_usuario="TRIA LUPA", local_instalacao="900001.5412.01",
        centro_planejamento="C1", ct_responsavel="T1", data_criacao=PH, data_ultima_modificacao=None, data_fim_desejado=LATER, data_hora_atualizacao_ods=LATER,
    )
    rows = notification_report(made_row(spark, odd_dir, "notifications", **note)).collect()
    assert len(rows) == 1
    want = {
        "nota_nr": "N9", "nota_tipo": "z1 ", "descricao": "Nota: pump", "cod_resp": None, "cod_ct_resp": "T1-C1", "cod_plat": "900001", "cod_sist": "5412",
        "dt_venc": LATER, "nova_data_ence": None, "sit_notas": "3 - TRIADA/GERAR ORDEM", "pend": 1, "quit": 0, "parada_ums": 1, "inc1": 0, "ultima_carga_ods": LATER,
    }
    assert {c: rows[0][c] for c in want} == want
    for kind in ("ZR", "zr  ", None):
        assert notification_report(made_row(spark, odd_dir, "notifications", **(note | {"tipo_nota": kind}))).isEmpty()


def test_work_order_report_of_one_order(spark, odd_dir):
    """A released order whose number is missing has a stage but no flag."""
    order = dict(ordem=None, tipo_ordem="PM", gpm_ordem="G1", centro_planejamento="C1", status_sistema_ordem="LIB", status_usuario_ordem="",
                 local_instalacao="900001", ct_responsavel="T1", data_base_fim=LATER, data_base_inicio=PH, data_hora_atualizacao_ods=LATER)
    want = {"ordem": None, "cod_resp": "G1 C1", "cod_plat": "900001", "cod_sist": "9000", "ct_resp_ordem": "T1", "sit_ordem": "2 - Ordem Liberada", "aber": 0, "lib": 0, "data_base_fim": LATER}
    row = work_order_report(made_row(spark, odd_dir, "work_orders", **order)).first()
    assert {c: row[c] for c in want} == want
    assert work_order_report(made_row(spark, odd_dir, "work_orders", **(order | {"ordem": "1"}))).first()["lib"] == 1
