"""Analytics, data quality and bulk business operations for property-market data on Apache Spark."""

from hearthlake.database import Change, Database, create_tables
from hearthlake.session import build_session
from hearthlake.sources.warehouse import Warehouse, open_database

__all__ = [
    "Change",
    "Database",
    "Warehouse",
    "build_session",
    "create_tables",
    "open_database",
]
