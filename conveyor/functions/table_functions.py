"""Ready-made table functions (Python UDTFs), registered by import path like user code."""

from __future__ import annotations


class OrderItems:
    """Table function: one row per item of an order, with its position from 1."""

    def eval(self, order_id: str, items: list):
        for i, item in enumerate(items or [], start=1):
            yield order_id, i, item


OrderItems.returnType = "order_id string, pos int, item string"
