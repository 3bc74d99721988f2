"""comarca: regional coverage analytics on Spark.

Turns three raw administrative inputs (a sectioned census by age, a school
registry and a directory of cultural centres) into a normalised relational
model and per-department reports, entirely as Spark DataFrame plans.

Subpackages:

- ``functions``: column expressions (text cleaning, code recoding, rates).
- ``operators``: reusable DataFrame operators (ordered fills and row ids,
  reshaping, grouped statistics).
- ``sources``: readers and writers (declared-schema tables, positional CSV,
  workbook grids, model snapshots, report CSV export).
- ``plans``: the normalisation pipeline, the reports and validation queries.
- ``streaming``: incremental versions of the population and count jobs.
"""

__version__ = "0.1.0"
