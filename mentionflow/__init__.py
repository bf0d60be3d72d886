"""Mention-graph analytics for social posts on Apache Spark.

The package turns a table of short posts into a who-mentions-whom graph and
answers questions about both: keyword search, engagement by weekday and author,
degrees, popularity, directed triangles, undamped rank passing and hop
distances.  Every operator takes and returns Spark DataFrames and runs as
ordinary Spark jobs, so the same code serves a laptop and a large cluster.

Sub-packages:

* ``functions``  -- column expressions (mention extraction, keyword tests).
* ``sources``    -- table schemas, readers and table writers.
* ``operators``  -- DataFrame -> DataFrame analytics.
* ``plans``      -- iterative jobs and storage layout (workspaces, adjacency).
* ``streaming``  -- Structured Streaming versions of the running analyses.
* ``jobs``       -- one function per named analysis over a folder of tables.
"""

__version__ = "0.1.0"
