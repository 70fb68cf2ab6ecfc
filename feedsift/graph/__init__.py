"""Iterative algorithms on the reply and mention graphs.

Every loop checkpoints its state to shared storage, so losing an executor costs at most one step.
Joins run on materialized tables, which lets adaptive query execution (AQE) split the skewed
partitions of high-degree nodes.
"""
