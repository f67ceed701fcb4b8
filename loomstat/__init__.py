"""loomstat: corpus statistics, table queries and model evaluation on Spark.

The package is organised by role:

* ``sources``   - readers and writers for the raw tables (corpus files, passenger
                  manifest, survey sheets, job timing log) and the text outputs.
* ``functions`` - column expressions: line splitting and the tokenizer modes.
* ``operators`` - DataFrame-to-DataFrame building blocks (counts, pairs, stripes,
                  prefixes, sketches, means, folds, metrics, run analytics).
* ``plans``     - the named jobs, each a function of ``(spark, folder)``.
* ``streaming`` - Structured Streaming versions of the corpus and log jobs.
"""

__version__ = "0.1.0"
