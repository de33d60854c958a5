"""feedsmith: batch and streaming pipelines for the post, place and author
feeds of an image-posting platform, built on Spark DataFrames.

The library reads raw feeds (tables, landed JSON topic files, JDBC tables or
record streams), cleans them with one shared set of DataFrame transforms,
joins them into one table of posts and reports on categories, posters,
sign-ups and follower counts.

Sub-packages:

* ``functions`` - Column expressions (placeholders, counts, times, payloads).
* ``operators`` - DataFrame transforms (cleaners, join, ranking, medians).
* ``plans`` - the reports and the end-to-end batch and publish jobs.
* ``sources`` - readers and writers (tables, topics, snapshots, JDBC).
* ``streaming`` - Structured Streaming decode, dedup and sink jobs.
"""

__version__ = "0.1.0"
