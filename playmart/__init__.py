"""A star-schema warehouse of listening logs and a song catalog, built on PySpark."""

from playmart.config import Rules, Settings
from playmart.storage.warehouse import Batch, Warehouse

__all__ = ["Batch", "Rules", "Settings", "Warehouse"]
