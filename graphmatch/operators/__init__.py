"""DataFrame-to-DataFrame operators over edge lists and matchings.

Every operator takes a ``keys`` argument naming the columns that identify one
graph (``("graph_id",)`` by default).  Many graphs are processed together in
one Spark job; nothing is ever grouped by graph alone except small per-graph
summaries.
"""
