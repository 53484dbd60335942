"""Status rules of the maintenance workflow.

A status string packs 4-letter codes of a system half and a user half,
``system + ' ' + user``.  Codes are searched as substrings of the upper-cased
string, spacing kept (``'LIB  CONF'`` holds two spaces).  A NULL status makes
every test unknown: a stage branch is skipped and a flag is 0.

Stages are first-match tables; flags are 0/1 integers.  Labels are output
values consumed by dashboards, so their spelling is part of the contract.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigflow.functions.text import concat_strict, is_blank

Has = Callable[[str], Column]


def status_string(system: Column | str, user: Column | str) -> Column:
    """``system + ' ' + user``, NULL when either half is NULL."""
    return concat_strict(system, F.lit(" "), user)


def has_code(status: Column) -> Has:
    """Return ``has(code)``: whether the upper-cased status contains ``code``."""
    upper = F.upper(status)
    return lambda code: upper.contains(code)


def first_match(branches: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """CASE WHEN ... in order; the first true branch wins, unknown counts as false."""
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def flag(cond: Column) -> Column:
    """0/1 flag; an unknown condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


# ---------------------------------------------------------------- measures

# Measure workflow stage labels (spelling, including 'ENCERADA', is the report's).
MEASURE_STAGE_SSUC = "7 - SSUC"
MEASURE_STAGE_ELIMINATED = "6 - ELIMINADA"
MEASURE_STAGE_SETTLED = "5 - QUITADA/ENCERADA"
MEASURE_STAGE_MEDE = "4 - MEDE - AG. QUITAR/ENCERRAR"
MEASURE_STAGE_ORDER = "4 - ORDEM GERADA"
MEASURE_STAGE_TRIAGED = "3 - TRIADA/GERAR ORDEM"
MEASURE_STAGE_NEW = "1 - RTI NOVA - AGUARD APROV PH"
MEASURE_STAGE_PH = "2 - APROV PH/AGUARD LIB DA OP"
MEASURE_STAGE_OTHER = "Verificar"


def measure_stage(status: Column, order: Column) -> Column:
    """Workflow stage of a measure from its status and its work order."""
    has = has_code(status)
    return first_match(
        [
            (has("SSUC"), MEASURE_STAGE_SSUC),
            (has("CANC") | has("ELIM"), MEASURE_STAGE_ELIMINATED),
            (has("MSUC"), MEASURE_STAGE_SETTLED),
            (has("MEDE"), MEASURE_STAGE_MEDE),
            (has("RECB") & ~is_blank(order), MEASURE_STAGE_ORDER),
            (has("RECB") & is_blank(order), MEASURE_STAGE_TRIAGED),
            (has("INIT") | has("CTEC"), MEASURE_STAGE_NEW),
            (has("PH"), MEASURE_STAGE_PH),
        ],
        MEASURE_STAGE_OTHER,
    )


def measure_flags(status: Column) -> dict[str, Column]:
    """Pending, settled and cancelled flags of a measure."""
    has = has_code(status)
    cancelled = has("CANC") | has("ELIM") | has("MREL")
    return {
        "pend": flag(~cancelled & ~has("MSUC")),
        "quit": flag(has("MSUC") & ~cancelled),
        "canc": flag(cancelled),
    }


# Days added to the action-plan approval date per criticality letter, tested in this order.
DUE_DAYS_BY_CODE = [("A", 0), ("B", 90), ("C", 360), ("D", 720)]


def measure_due_date(code: Column, ph_date: Column) -> Column:
    """Deadline by criticality: the first letter the code contains, ignoring case.

    A NULL code, or a code with none of the letters, has no deadline.
    """
    upper = F.upper(code)
    expr = F.when(code.isNull(), F.lit(None).cast("timestamp_ntz"))
    for letter, days in DUE_DAYS_BY_CODE:
        due = ph_date if days == 0 else F.timestamp_add("DAY", F.lit(days), ph_date)
        expr = expr.when(upper.contains(letter), due)
    return expr


def measure_closed_at(msuc: Column, canc: Column, elim: Column) -> Column:
    """Closure date: the first milestone present in the order MSUC, CANC, ELIM."""
    return F.coalesce(msuc, canc, elim)


# ------------------------------------------------------------------- notes

NOTE_STAGE_ELIMINATED = "6 - ELIMINADA"
NOTE_STAGE_SETTLED = "5 - QUITADA/ENCERRADA"
NOTE_STAGE_ORDER = "4 - ORDEM GERADA"
NOTE_STAGE_TO_TRIAGE = "1 - AVALIAR/TRIAR NOTA"
NOTE_STAGE_SUSPENDED = "2 - SUSPENSA"
NOTE_STAGE_TRIAGED = "3 - TRIADA/GERAR ORDEM"
NOTE_STAGE_WAITING = "0 - AGUARD.LIB/APROV"
NOTE_STAGE_OTHER = "VERIFICAR"

# Contingency classes, tested in this order (rule order wins over position in the string).
CONTINGENCY_LABELS = [
    ("CNTN", "Contingenciamento Não Necessário"),
    ("CONT", "Contingenciado/Análise Cont"),
    ("CNTS", "Contingenciamento Necessário"),
    ("CNTA", "Avaliar Nec. Contingenciamento"),
]

# Codes that mark a shutdown or campaign.
SHUTDOWN_CODES = ["LUCA", "LUPA", "PPRO", "SUMS"]


def note_closed_at(closure: Column, last_modified: Column) -> Column:
    """Closure date, else last-modified date."""
    return F.coalesce(closure, last_modified)


def note_stage(status: Column, order: Column) -> Column:
    """Workflow stage of a note; 'has an order' means the order is not NULL."""
    has = has_code(status)
    has_order = order.isNotNull()
    return first_match(
        [
            (has("MREL"), NOTE_STAGE_ELIMINATED),
            (has("MSEN"), NOTE_STAGE_SETTLED),
            (has("MSPR") & has_order, NOTE_STAGE_ORDER),
            (has("MSPR") & ~has("TRIA") & ~has("SUSP"), NOTE_STAGE_TO_TRIAGE),
            (has("MSPR") & has("SUSP"), NOTE_STAGE_SUSPENDED),
            (has("MSPR"), NOTE_STAGE_TRIAGED),
            (has("MSPN") | has("MSDI"), NOTE_STAGE_WAITING),
        ],
        NOTE_STAGE_OTHER,
    )


def note_flags(status: Column, order: Column, closed_at: Column) -> dict[str, Column]:
    """The ten 0/1 flags of a note, in report order."""
    has = has_code(status)
    has_order = order.isNotNull()
    no_order = order.isNull()
    closed = closed_at.isNotNull()
    untriaged = has("MSPR") & ~has("TRIA")
    return {
        "pend": flag(closed_at.isNull()),
        "quit": flag(closed & ~has("MREL") & ~has("MSEN")),
        "canc": flag(closed & (has("MREL") | has("MSEN"))),
        "imed_pria": flag(has("IMED") | has("PRIA")),
        "impd": flag(has("IMPD")),
        "susp": flag(untriaged & has("SUSP") & no_order),
        "inc1": flag(has("MSPR") & has("TRIA") & has("SUSP") & no_order),
        "inc2": flag(untriaged & ~has("SUSP") & has_order),
        "inc3": flag(untriaged & has("SUSP") & has_order),
        "parada_ums": flag(_any(has, SHUTDOWN_CODES)),
    }


def note_contingency(status: Column) -> Column:
    """Contingency class; NULL when no code matches."""
    has = has_code(status)
    return first_match([(has(code), label) for code, label in CONTINGENCY_LABELS], None)


# ------------------------------------------------------------------ orders

ORDER_STAGE_ARCHIVED = "0 - Arquivamento SAP"
ORDER_STAGE_OPEN = "1 - Ordem Aberta"
ORDER_STAGE_CONFIRMED = "4 - Ordem Conf.Final"
ORDER_STAGE_PART_CONFIRMED = "3 - Ordem Conf.Parcial"
ORDER_STAGE_RELEASED = "2 - Ordem Liberada"
ORDER_STAGE_ELIMINATED = "6 - Ordem Eliminada/ Não Executada"
ORDER_STAGE_TECH_CLOSED = "5 - Ordem Encerrada tecnicamente"
ORDER_STAGE_CLOSED = "6 - Ordem Comercialmente"
ORDER_STAGE_OTHER = "Verificar"

# Codes that mark an eliminated or not executed order.
ORDER_ELIMINATION_CODES = ["NEXE", "MREL", "EXCL", "SCAN", "ELIM"]

# The flag each order stage implies; stages not listed imply none.
ORDER_STAGE_FLAG = [
    (ORDER_STAGE_OPEN, "aber"),
    (ORDER_STAGE_RELEASED, "lib"),
    (ORDER_STAGE_PART_CONFIRMED, "lib_cnpa"),
    (ORDER_STAGE_CONFIRMED, "lib_conf"),
    (ORDER_STAGE_TECH_CLOSED, "ente"),
    (ORDER_STAGE_CLOSED, "ence"),
]


def order_stage(status: Column) -> Column:
    """Workflow stage of a work order; the confirmation patterns need two spaces."""
    has = has_code(status)
    return first_match(
        [
            (status.isNull() | is_blank(status), ORDER_STAGE_ARCHIVED),
            (has("ABER"), ORDER_STAGE_OPEN),
            (has("LIB  CONF"), ORDER_STAGE_CONFIRMED),
            (has("LIB  CNPA"), ORDER_STAGE_PART_CONFIRMED),
            (has("LIB"), ORDER_STAGE_RELEASED),
            (_any(has, ORDER_ELIMINATION_CODES), ORDER_STAGE_ELIMINATED),
            (has("ENTE"), ORDER_STAGE_TECH_CLOSED),
            (has("ENCE"), ORDER_STAGE_CLOSED),
        ],
        ORDER_STAGE_OTHER,
    )


def order_flags(status: Column, order: Column) -> dict[str, Column]:
    """Six 0/1 flags of a work order, each requiring a non-NULL order number."""
    has = has_code(status)
    known = order.isNotNull()
    return {
        "aber": flag(has("ABER") & known),
        "lib": flag(has("LIB") & ~has("CNPA") & ~has("CONF") & known),
        "lib_cnpa": flag(has("LIB") & has("CNPA") & known),
        "lib_conf": flag(has("LIB") & has("CONF") & known),
        "ente": flag(has("ENTE") & known),
        "ence": flag(has("ENCE") & known),
    }


def _any(has: Has, codes: Sequence[str]) -> Column:
    cond = has(codes[0])
    for code in codes[1:]:
        cond = cond | has(code)
    return cond
