"""Word counts, tagged-record routing and contact joins over text streams, on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers),
``operators`` (DataFrame to DataFrame steps), ``sinks`` (writers),
``streaming`` (streaming jobs and how to run them) and ``plans`` (complete
jobs over a folder of stored tables).
"""
