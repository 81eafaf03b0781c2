"""colscope: profile warehouse tables and build a searchable metadata catalog on Spark.

Every job is a function from DataFrames to DataFrames.  Source tables are profiled
column by column in one pass (unpivot, partial aggregation, per-column ranks),
metadata documents are parsed into fixed-schema catalog records, and catalog
searches are vector joins.  Steps that a language model can do take a model
function from the caller and have a deterministic offline default.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
