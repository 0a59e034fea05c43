"""kinoflow: recommendation and viewing-behaviour analytics on Spark.

The library is a set of DataFrame-in, DataFrame-out functions over play logs,
explicit ratings, ad-exchange logs, site activity logs and title embeddings:

* ``kinoflow.sources``    readers, parsers and writers of the raw tables;
* ``kinoflow.functions``  column expressions (strict dates, string hashes, vectors);
* ``kinoflow.operators``  the analytical building blocks (pair statistics,
  top-k, similarity, recommendation, evaluation, reports, models);
* ``kinoflow.plans``      ready-made jobs that read a folder of tables and
  return one result DataFrame each;
* ``kinoflow.streaming``  Structured Streaming jobs.
"""

__version__ = "0.1.0"
