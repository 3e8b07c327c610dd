"""linnet: batch and streaming analytics on station readings, text corpora and web link graphs.

Every public function takes and returns Spark DataFrames, so the work runs on the
cluster and the optimizer sees whole plans.  The package is organised as:

* ``linnet.sources``   -- readers with declared schemas and text/table writers
* ``linnet.functions`` -- column expressions (validation, tokenising, formatting, link decoding)
* ``linnet.operators`` -- DataFrame-in, DataFrame-out building blocks
* ``linnet.plans``     -- named jobs taking ``(spark, data_dir)``, built from the operators
* ``linnet.streaming`` -- Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
