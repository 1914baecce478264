"""linkstats: link and clickstream analytics on Apache Spark.

The package turns raw redirect request logs into enriched click events (in
batch or as a stream), reports traffic over time and by country, referrer,
device, browser and link, maintains link tables through bulk create, update,
soft-delete and expiry jobs, and extracts readable slugs from language-model
replies.  Every operator is a plain ``DataFrame -> DataFrame`` function built
on Spark's public API, so operators compose with ``DataFrame.transform``.

Layout:

- ``linkstats.sources``: declared schemas, table readers and writers.
- ``linkstats.functions``: column expressions shared by the operators.
- ``linkstats.operators``: capture, report, link-table and slug operators.
- ``linkstats.streaming``: Structured Streaming versions of capture and the
  live 24-hour traffic view.
- ``linkstats.plans``: end-to-end jobs that read a folder of Parquet tables,
  run one operator chain and return (and, where the job has a sink, write)
  its result.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
