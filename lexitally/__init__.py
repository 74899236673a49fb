"""Word-frequency jobs for large text collections, built on Spark DataFrames.

The package is laid out by role:

* ``functions`` -- column expressions: tokenizers, case folding, white-space
  stripping and JSON quoting.  They are ``Column -> Column`` and run inside
  Spark's generated code.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: exploding
  tokens, counting, merging partial counts, stop-word removal, ranking and
  positions within very large groups.
* ``sources`` / ``sinks`` -- reading tables, text files, stop lists and count
  output files; writing tab-separated count files.
* ``plans`` -- the jobs themselves, each a function of
  ``(spark, tables_dir)`` that returns a DataFrame.
* ``streaming`` -- jobs over a live feed of lines.
"""

__version__ = "0.1.0"
