"""windrose: event-log and trade analytics as Spark jobs.

The package turns raw behaviour logs, web logs, marketing and ad-click
events, login attempts, order and payment events, trade exports and SQL
dumps into windowed statistics, rankings, alerts and migration scripts.
Everything is expressed with the DataFrame / SQL API so that Catalyst
plans it and the work is partitioned and shuffled by Spark.

Layout:
    sources    reading tables, text lines, dumps; writing text and topics
    functions  column expressions shared by many jobs (time, markets, SQL text)
    operators  DataFrame -> DataFrame building blocks (windows, ranking, ...)
    plans      whole jobs taking (spark, data_dir), one per report
    streaming  Structured Streaming forms of the jobs
"""

__all__ = ["session"]
