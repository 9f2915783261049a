"""trigrove: word-trigram statistics and next-word completion on Spark.

From counted word trigrams (raw corpus lines, saved count files or a table of
documents) the package builds word, pair and trigram count tables, scores each
observed trigram by interpolating trigram, pair and word ratios, and ranks the
candidate next words of every two-word context. Every step is a DataFrame in,
DataFrame out function, so jobs compose with ``DataFrame.transform`` and run
unchanged from a laptop to a large cluster.

Sub-packages:

* ``sources``   -- readers: corpus lines, shard files, saved count/score files,
  documents, completion requests, model folders.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- counting, joining, scoring, ranking, lookups, reports,
  sketches and text sinks.
* ``plans``     -- whole jobs: build, score, rank, merge, command-line entry.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
