"""Business definitions for `transacoes`, where each row is one report on one instalment.

Three expressions check whether a sale is paid in instalments, and they disagree when the count
is '1': `net_amount` treats it as a single payment, while `volume` and `instalment_type` treat it
as an instalment sale. Published figures depend on each definition, so they are deliberately kept
separate.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrecon.functions.audit import local_timestamp_lit
from cardrecon.functions.money import percent

FORECAST = "Previsão"
SETTLED = "Liquidação Normal"
SETTLED_EARLY = "Liquidação Antecipada"

NET_COLUMNS = ("numero_total_parcelas", "valor_liquido_venda", "valor_liquido_parcela")

_HHMMSS_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def has_status(*statuses: str) -> Column:
    """Check whether the report has one of the given statuses."""
    return F.col("tipo_lancamento").isin(*statuses)


def net_amount() -> Column:
    """Return the net amount the merchant receives for the instalment."""
    is_single_payment = F.col("numero_total_parcelas").isin("0", "1", "")
    return F.when(is_single_payment, F.col("valor_liquido_venda")).otherwise(
        F.col("valor_liquido_parcela")
    )


def volume() -> Column:
    """Return the gross amount on which the instalment's fee is charged."""
    return _sale_or_instalment_amount("valor_bruto_venda", "valor_bruto_parcela")


def charged_fee() -> Column:
    """Return the fee reported by the acquirer for the instalment."""
    return _sale_or_instalment_amount("valor_desconto", "valor_desconto_parcela")


def _sale_or_instalment_amount(sale_col: str, instalment_col: str) -> Column:
    is_single_payment = F.col("numero_total_parcelas") == "0"
    return F.when(is_single_payment, F.col(sale_col)).otherwise(F.col(instalment_col))


def sale_fee() -> Column:
    """Return the merchant discount (MDR) for the whole sale: gross minus net."""
    return F.col("valor_bruto_venda") - F.col("valor_liquido_venda")


def sale_rate() -> Column:
    """Return `sale_fee` as a percentage of gross. Only meaningful if `has_positive_gross`."""
    return percent(sale_fee(), "valor_bruto_venda")


def has_positive_gross() -> Column:
    """Check whether the gross sale amount is positive."""
    return F.col("valor_bruto_venda") > 0


def instalment_type() -> Column:
    """Return the applicable product rate card column, comparing the instalment count as text."""
    return F.when(F.col("numero_total_parcelas") > "01", "parcelado").otherwise(
        "a_vista"
    )


def fee_category() -> Column:
    """Return the applicable brand rate card column."""
    raw_count = F.col("numero_total_parcelas")
    num_instalments = F.when(
        raw_count.rlike(r"^[0-9]+\z"), raw_count.cast("double")
    ).otherwise(0)
    is_credit = F.col("tipo_produto") == "C"
    return (
        F.when(F.col("tipo_produto") == "D", "Debit")
        .when(is_credit & (num_instalments <= 1), "Sight")
        .when(is_credit & (num_instalments <= 6), "2-6x")
        .when(is_credit & (num_instalments <= 12), "7-12x")
        .otherwise("Other")
    )


def payment_count() -> Column:
    """Return the expected number of payments, or 1 if the count is missing, invalid or zero."""
    raw_count = F.col("numero_total_parcelas")
    return F.greatest(
        F.when(raw_count.rlike(r"^[0-9]{1,2}\z"), raw_count.cast("int")), F.lit(1)
    )


def has_known_card() -> Column:
    """Check whether the masked card number is neither empty nor all zeros."""
    return F.ltrim("numero_cartao", F.lit("0")) != ""


def has_valid_sale_time() -> Column:
    """Check whether `horario_transacao` is a valid time in HHMMSS format."""
    return F.col("horario_transacao").rlike(_HHMMSS_PATTERN)


def sale_date() -> Column:
    """Return the date of the sale."""
    return F.col("data_transacao").cast("date")


def sale_month() -> Column:
    """Truncate the sale date to the first day of its month."""
    return F.trunc(sale_date(), "month")


def month_label(month: Column | str) -> Column:
    """Format a month as yyyy-MM."""
    return F.date_format(month, "yyyy-MM")


def sold_in_month(month: date) -> Column:
    """Check whether the sale is in `month`, using a range to allow Parquet predicate pushdown."""
    if month.day != 1:
        raise ValueError(f"a month is named by its first day, not by {month}")
    next_month = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
    return (F.col("data_transacao") >= start_of_day(month)) & (
        F.col("data_transacao") < next_month
    )


def sold_in_trailing_year(as_of: date) -> Column:
    """Check whether the sale is at most 12 months before `as_of`. Later sales also match."""
    return F.col("data_transacao") >= F.add_months(F.lit(as_of), -12).cast(
        "timestamp_ntz"
    )


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a literal, so timestamp columns need no cast to compare."""
    return local_timestamp_lit(datetime.combine(day, time()))
