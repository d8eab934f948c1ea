"""tagspace: tag-based item similarity and steerable recommendations on Spark.

Items are described by sparse tag vectors stored in long form, one row per
(item_id, tag).  Everything in this package is a DataFrame-in, DataFrame-out
function, so the pieces compose into jobs that Catalyst plans as a whole:

* ``tagspace.sources``   - declared-schema readers and table sinks
* ``tagspace.operators`` - vector building, critiques, similarity, approximate
  neighbours, explanations, tag analytics, learned tag relevance
* ``tagspace.functions`` - column expressions (links, bands, labels)
* ``tagspace.plans``     - end-to-end jobs over a folder of input tables
* ``tagspace.streaming`` - incremental versions of the serving and counting jobs
* ``python -m tagspace`` - list and run the jobs from a shell
"""

__version__ = "0.1.0"
