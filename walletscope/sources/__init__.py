"""Reading the wallet tables with their declared schemas."""

from walletscope.sources.tables import (
    FACT_COLUMNS, FACT_SCHEMA, FACT_TABLES, SUCCESS_STATUS, SchemaMismatch, WalletTables,
    load_wallet_tables, read_declared, table_path, wallet_query)

__all__ = [
    "FACT_COLUMNS", "FACT_SCHEMA", "FACT_TABLES", "SUCCESS_STATUS", "SchemaMismatch",
    "WalletTables", "load_wallet_tables", "read_declared", "table_path", "wallet_query",
]
