"""Forests of unlimited depth with exact splits, whose nodes are stored in distributed tables and never collected.

A tree without a depth limit has about as many nodes as the table has rows. Nodes too large for one task are split
using aggregations and joins (``top``). Below them, rows are shuffled by node and one task grows each whole subtree
(``growth``). Both stages use the same ``rules``, so the forest does not depend on the threshold between them. For
scoring, rows are routed through the top nodes and then cogrouped with their subtrees (``tables``).
"""
