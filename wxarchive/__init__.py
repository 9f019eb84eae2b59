"""Spark-native loading and analysis of a daily weather-station archive.

Subpackages:

* ``sources``   - fixed-width dimension files and headered CSV observation files.
* ``functions`` - column expressions: parsing, units, code labels, calendar arithmetic.
* ``operators`` - DataFrame-in, DataFrame-out filters, joins, audits and reports.
* ``sinks``     - publishing tables, the clustered fact layout, comments and tags.
* ``streaming`` - incremental, exactly-once loading of newly landed files.
* ``plans``     - whole jobs over a folder of raw inputs, one function per job.
"""
