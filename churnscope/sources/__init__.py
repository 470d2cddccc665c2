"""Readers and writers: warehouse tables, the wide extract, reports and keyed tables."""

from churnscope.sources.warehouse import Warehouse, read_table, read_warehouse

__all__ = ["Warehouse", "read_table", "read_warehouse"]
