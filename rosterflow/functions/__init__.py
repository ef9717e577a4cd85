"""Column expressions that use Spark built-ins and work on both batch and streaming DataFrames."""
