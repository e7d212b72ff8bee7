"""Column expressions that classify statements by file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTRATO = "EXTRATO"
TRICARD = "TRICARD"

# Target table for each TRICARD file type, in order of matching precedence.
TRICARD_TABLES = {
    "VENDA": "tricard_vendas",
    "FINANCEIRO": "tricard_financeiro",
    "SALDO": "tricard_saldos",
}


def base_name(path: Column | str) -> Column:
    """Extract the last path segment, which identifies a file regardless of its folder."""
    return F.substring_index(path, "/", -1)


def file_family(file_name: Column) -> Column:
    """Return TRICARD or EXTRATO, or null if the file is not a statement."""
    return F.when(file_name.contains(TRICARD), TRICARD).when(
        file_name.contains(EXTRATO), EXTRATO
    )


def kind(file_name: Column) -> Column:
    """Return the TRICARD file type, or null for other files and names without a known type."""
    matched_type = F.coalesce(
        *(
            F.when(file_name.contains(f"_{file_type}."), file_type)
            for file_type in TRICARD_TABLES
        )
    )
    return F.when(file_name.contains(TRICARD), matched_type)


def target_table(file_name: Column) -> Column:
    """Return the target fact table for the file's detail records, or null if there is none."""
    table = F.when(file_family(file_name) == EXTRATO, "transacoes")
    for file_type, tricard_table in TRICARD_TABLES.items():
        table = table.when(kind(file_name) == file_type, tricard_table)
    return table
