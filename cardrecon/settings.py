"""Merchant-specific settings."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class StatementRules:
    """Header values an EXTRATO file must have to be accepted for this merchant."""

    layout_version: str = "002.0a"
    recipient: str = "000074120"


@dataclass(frozen=True)
class BankRules:
    """Rules for identifying card deposits on the bank statement.

    An entry is a card credit if its description contains `credit_keyword` but not
    `excluded_keyword`. Two amounts match if they differ by less than `tolerance`.
    """

    credit_keyword: str = "Triangulo"
    excluded_keyword: str = "Antecipação"
    tolerance: Decimal = Decimal("0.02")
