"""blocklens: a Spark-native study of code smells in block-based programs.

The package loads project metadata, smell reports, size metrics and creator
scores, assembles them into one row per project, and computes prevalence,
size-weighted thresholds, risk shares and segment comparisons as lazy
DataFrame plans.  Sub-packages:

* ``functions`` - column expressions (levels, densities, percentages).
* ``sources``   - scans, sinks, document templates, legacy JSON and BSON dumps.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named study queries over a folder of input tables.
* ``streaming`` - Structured Streaming jobs over arriving reports.
"""

__version__ = "0.1.0"
