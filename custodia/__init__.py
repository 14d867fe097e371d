"""custodia: data-governance and privacy analytics as Spark DataFrame jobs.

The package follows one loop: load raw files into typed tables, find and tag
the columns that hold personal data, give every role its own rows and masked
values, redact free text before models read it, and report on protection
coverage, model cost and unusual use.

Layout:

* ``sources``    readers for the landing area (CSV, JSON, documents) and tables
* ``functions``  Column -> Column building blocks (masks, shared SQL functions,
                 personal-data span patterns)
* ``operators``  DataFrame -> DataFrame jobs (access, classification, tags,
                 policies, text, monitoring, model access, inference)
* ``plans``      the named jobs over a folder of tables, with their parameters
* ``streaming``  Structured Streaming alerts over the usage log
"""

__version__ = "0.1.0"
