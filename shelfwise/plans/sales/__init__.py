"""Decision-support reports over the order tables.

To avoid skew, order lines are pre-aggregated by join key wherever possible, so a best-selling part
or a bulk order contributes one row to the join. Otherwise, the join is salted.
"""
