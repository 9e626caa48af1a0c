"""Jobs: read inputs, run operators, write result tables to new directories.

Each job module has a ``run_*`` function for use from Python and a ``main`` for
``spark-submit`` that takes input and output locations as arguments.
"""
