"""Track TRICARD sales through to settlement. They are separate from the sales in `transacoes`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrecon.functions.money import difference, percent, total
from cardrecon.sources.tricard_layout import ADJUSTMENT, CREDIT, EARLY_PAYMENT


def batch_settlement(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """Sum the sold, credited, advanced, adjusted and outstanding amounts per store and batch."""
    batch_keys = ["numero_pv", "numero_rv"]
    record_type = F.col("tipo_registro")
    amount = F.col("valor_lancamento")
    records = sales.select(*batch_keys, "valor_liquido").unionByName(
        movements.select(
            *batch_keys, record_type, amount, "indicador_cd", "valor_credito_original"
        ),
        allowMissingColumns=True,
    )
    sold = total("valor_liquido")
    credited = total(amount, record_type == CREDIT)
    advanced = total("valor_credito_original", record_type == EARLY_PAYMENT)
    signed_amount = F.when(F.col("indicador_cd") == "D", -amount).otherwise(amount)
    return (
        records.where(F.col("numero_rv") != "")
        .groupBy(*batch_keys)
        .agg(
            F.count("valor_liquido").alias("sale_count"),
            sold.alias("sold_net"),
            credited.alias("credited"),
            advanced.alias("advanced"),
            difference(advanced, total(amount, record_type == EARLY_PAYMENT)).alias(
                "advance_cost"
            ),
            total(signed_amount, record_type == ADJUSTMENT).alias("adjusted"),
            difference(sold, credited + advanced).alias("outstanding"),
        )
    )


def monthly_fees(sales: DataFrame) -> DataFrame:
    """Aggregate sales and fees by month and number of instalments."""
    gross = total("valor_bruto")
    fee = total(F.col("valor_bruto") - F.col("valor_liquido"))
    return sales.groupBy(
        F.trunc("data_venda", "month").alias("mes"), "numero_parcelas"
    ).agg(
        F.count("*").alias("total_transacoes"),
        gross.alias("valor_total"),
        fee.alias("mdr_nominal"),
        percent(fee, gross).alias("mdr_percentual"),
    )


def open_position(balances: DataFrame) -> DataFrame:
    """Return each store's open receivables per snapshot and the change from its previous snapshot.

    `balances` must include each file's `header_date`. Snapshots without one cannot be ordered and
    are dropped.
    """
    is_due_within_30_days = F.datediff("data_vencimento", "header_date") <= 30
    snapshots = (
        balances.where(F.col("header_date").isNotNull())
        .groupBy("numero_pv", F.col("header_date").alias("snapshot_date"))
        .agg(
            F.count("*").alias("balance_count"),
            total("valor_liquido").alias("open_net"),
            total("valor_liquido", is_due_within_30_days).alias("due_30_net"),
        )
    )
    previous_net = F.lag("open_net").over(
        Window.partitionBy("numero_pv").orderBy("snapshot_date")
    )
    return snapshots.withColumn("net_change", difference("open_net", previous_net))
