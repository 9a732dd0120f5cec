"""Small document tables that the tests build themselves."""

from __future__ import annotations


def documents(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


def groups_of(pairs, nodes):
    """Brute force: node -> the smallest node that it reaches over the pairs."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
