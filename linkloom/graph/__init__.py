"""Cluster ads and pages that are connected by shared keys, URLs or contacts.

Graphs are represented as (`node`, `token`) membership rows. Nodes that share a token are
neighbours. Pairwise edges are never materialized, so any number of nodes can share a token.
"""
