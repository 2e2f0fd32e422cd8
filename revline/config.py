"""Vocabulary, labels and tunables shared by the operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Movement type literals the analyses recognise (exact, case-sensitive match).
TRANSFER = "Bonifico a Vs Favore"  # incoming top-up transfer
INVOICES = "Pagamenti diversi"  # invoices paid
ADVANCES = "Giroconto Anticipazioni TMI"  # book transfer for advances
LOAN_PAYOFF = "Addebito Estinz. Finanziamento"  # loan payoff debit
LOAN_DISBURSEMENT = "Accredito per liq.ne finan.to"  # loan disbursement credit

KNOWN_TYPES = (TRANSFER, INVOICES, ADVANCES, LOAN_PAYOFF, LOAN_DISBURSEMENT)

INTEREST = "Interessi passivi"  # interest charged on the drawn amount

# Daily flow columns and the movement type each one sums, in output order.
FLOW_COLUMNS = (
    ("invoices_paid", INVOICES),
    ("advances", ADVANCES),
    ("loan_payoffs", LOAN_PAYOFF),
    ("loan_disbursements", LOAN_DISBURSEMENT),
)

# Transfer-day classes: (code, label), in the order the rules are tried.
# The two percentages follow the threshold; see classify.category_labels.
CLASS_IN_CREDIT = ("SA", "bonifici effettuati in presenza di saldo attivo")
CLASS_UNNECESSARY = ("B < {pct}%", "bonifici non necessari (utilizzo < {pct}% dell'accordato)")
CLASS_ABOVE_LIMIT = ("BSA", "bonifici che superano il totale accordato")
CLASS_CORRECT = ("C", "corretto")

DEFAULT_THRESHOLD = Decimal("0.75")

# Reconciliation wording (Italian, as the analysts read it).
VERDICT_CORRECT = "gestione corretta"
VERDICT_EXCESS = (
    "i bonifici sono superiori di {excess} rispetto all'importo necessario "
    "per coprire le fatture pagate"
)
SUMMARY = (
    "Nel periodo dal {start} al {end} sono stati pagati {invoices} € di fatture su nuovo "
    "e sono stati effettuati bonifici di reintegro per {transfers} €"
)

# Calendar horizon of the carried-forward daily series.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

# Width, in bits of seq, of one block of the blocked prefix scan: a window
# partition never holds more than 2**SCAN_SHIFT rows, however large an account.
SCAN_SHIFT = 21

MONEY = "decimal(18,2)"
