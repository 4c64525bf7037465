"""Cohort analysis and frequent-pattern mining on Spark DataFrames.

The package joins gene-expression measurements to a patient registry,
counts strongly expressing patients per cancer diagnosis, mines the gene
sets that are often strongly expressed together and derives association
rules from them.  The mining operators accept any table of baskets.

Layout:

* ``functions``  column expressions shared by every operator
* ``sources``    table loaders, delivered-text parsers and text sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a data folder and write reports
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
