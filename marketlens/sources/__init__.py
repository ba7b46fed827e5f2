"""Table sources: declared schemas, loading, and the current-version views every query starts from."""

from marketlens.sources.tables import SCHEMAS, Tables, current_orders, money_rows

__all__ = ["SCHEMAS", "Tables", "current_orders", "money_rows"]
