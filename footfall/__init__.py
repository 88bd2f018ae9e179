"""Event-time analytics for e-commerce clickstream, web log, login and order data in PySpark."""

from footfall.session import build_session

__all__ = ["build_session"]
