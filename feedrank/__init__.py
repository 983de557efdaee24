"""feedrank: a PySpark engine for article recommendation and feedback analytics.

The package turns a news service's stored tables (articles, users, reaction
state, a feedback event log, request logs and a raw text corpus) into Spark
jobs that serve every user at once:

* ``sources``    reading tables, the raw corpus and JDBC stores;
* ``functions``  column expressions shared by the jobs (validation, ratings,
                 text clean-up, previews);
* ``operators``  ``DataFrame -> DataFrame`` building blocks (feedback folding,
                 popularity, TF-IDF features, similarity, ALS, feeds, cards);
* ``plans``      table-level jobs ``(spark, folder) -> DataFrame`` that read a
                 folder of Parquet tables and run one report or pipeline;
* ``streaming``  Structured Streaming versions of the state and counter jobs.
"""

__version__ = "0.1.0"
