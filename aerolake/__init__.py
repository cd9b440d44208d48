"""aerolake: a PySpark engine for aircraft position reports.

Raw feed payloads and topic messages are decoded into a partitioned staging
table, refined into an aircraft history (type-2 slowly changing dimension) and
a position fact table, and summarised into five marts (current flights, hourly
airport traffic, daily airline statistics, regional counts and anomalies) that
dashboard panels and ad-hoc SQL read.  Every step is a DataFrame plan; I/O
lives at the edges in ``aerolake.sources``.
"""

__version__ = "0.1.0"
