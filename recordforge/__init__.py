"""Data-quality operators for messy tabular records, built on Spark DataFrames.

The library turns raw text extracts into clean, unique, validated tables:
read under an explicit schema, normalise strings, dates and codes, keep the
best record of each duplicate group, check declarative rules, quarantine
rejected rows with their reasons, load the rest and report quality metrics.

Every operator is a pure function from DataFrames and Columns to DataFrames
and Columns.  Operators trigger no Spark jobs; only the sinks in
``recordforge.sources`` and the runners in ``recordforge.plans`` and
``recordforge.streaming`` act.
"""

__version__ = "0.1.0"
