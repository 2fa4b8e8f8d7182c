"""Link-graph analytics for wiki dumps on Spark.

The package reads MediaWiki-style XML dumps (as framed records or raw
lines), extracts page titles and wiki links, removes links to pages that
do not exist, builds edge and adjacency tables, scores pages with a
damped, fixed-iteration link-importance algorithm, and writes the page
count, rank states and rankings as tab-separated text.

Layout:

* ``functions``  column expressions (title, body and link parsing, text formats)
* ``sources``    readers and writers (tables, record framing, saved text files)
* ``operators``  DataFrame-to-DataFrame building blocks (graph, rank, order)
* ``plans``      complete jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
