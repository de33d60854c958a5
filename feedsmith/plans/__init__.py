"""Reports over the joined posts and the end-to-end jobs.

* ``reports`` - the reports, each a function of the joined table.
* ``catalog`` - every query as a function of ``(spark, folder)``.
* ``batch`` / ``staged`` - landed files to snapshot and daily reports, in
  one call or as separately run stages.
* ``publish`` - bulk export of the source tables to topics and streams.
* ``delivery`` / ``profile`` - ingestion checks: stream delivery quality
  and the cleaning profile of the raw feeds.
"""
