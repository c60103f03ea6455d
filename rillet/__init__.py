"""rillet: batch and streaming analytics on Spark DataFrames.

Four families of jobs share one small library:

* text: token counts, top words, totals and hashtag mentions;
* scores: parsing comma-separated score records under three validation
  profiles and averaging them per gender and age band;
* stocks: yearly price-stability and dividend ratings, their reports,
  incremental upserts and the file/database/catalog plumbing around them;
* streams: the same computations kept current over Structured Streaming.

Every job is a Spark plan built from ``pyspark.sql.functions``; Python only
assembles the plan.
"""

__version__ = "0.1.0"
