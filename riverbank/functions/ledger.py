"""Column rules of the personal-finance ledger.

The labels below are the business vocabulary of the bank exports and of the
ledger tables (Portuguese, as the exports write them):

- ``Debito`` / ``Credito``: which export a movement came from (bank account or card).
- ``PAGO`` / ``RECEBIDO``: money paid out or received.
- ``Pagamento de fatura``: the statement line that pays a card bill.
- ``Pagamento recebido``: the card-bill line that records that payment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbank.functions.text import parse_iso_date

SOURCE_ACCOUNT = "Debito"
SOURCE_CARD = "Credito"
PAID = "PAGO"
RECEIVED = "RECEBIDO"
BILL_PAYMENT = "Pagamento de fatura"
BILL_PAYMENT_RECEIVED = "Pagamento recebido"

# The end of a card purchase's text that says which instalment of how many it is.
INSTALMENT = r" - Parcela ([0-9]{1,2})/([0-9]{1,2}) *\z"

# A counterparty starts right after " - " with a character that is neither a
# hyphen nor an ASCII digit, and runs as long as such characters continue.
COUNTERPARTY_PATTERN = r" - ([^-0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_direction(amount: Column | str) -> Column:
    """PAGO for a negative amount; anything else, zero and NULL included, is RECEBIDO."""
    return F.when(_col(amount) < 0, F.lit(PAID)).otherwise(F.lit(RECEIVED))


def extract_counterparty(description: Column | str) -> Column:
    """Statement counterparty: first qualifying run after ' - ', untrimmed; '' when none; NULL stays NULL."""
    return F.regexp_extract(_col(description), COUNTERPARTY_PATTERN, 1)


def extract_merchant(title: Column | str) -> Column:
    """Card merchant: the title before its first ' - ', or the whole title."""
    return F.substring_index(_col(title), " - ", 1)


def bill_date_from_file_name(file_name: Column | str) -> Column:
    """Bill due date held in characters 8 to 17 of a bill file's base name (Fatura_yyyy-MM-dd.csv)."""
    return parse_iso_date(F.substring(_col(file_name), 8, 10))


def negate_amount(amount: Column | str) -> Column:
    """Card amounts flip sign in the ledger: purchases become outflows, refunds inflows."""
    return -_col(amount)
