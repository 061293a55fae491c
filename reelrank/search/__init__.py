"""Exact, approximate and similarity-threshold vector search, implemented as Spark joins.

A *probe* is a query vector whose top ``k`` matches are requested, and an *item* is an indexed
vector. Each Spark task compares bounded blocks of probes and items and keeps only its local top
matches, which a window function then merges. Discarded pairs are never materialized as rows.
"""
