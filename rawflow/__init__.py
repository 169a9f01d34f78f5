"""rawflow: ingestion and data-quality jobs for drinking-water analysis results on Spark.

The library turns landed pages of a paginated JSON API into a typed 32-column results table,
publishes it without losing the previous copy on failure, and offers DataFrame operators for
unnesting, profiling, model building and data-quality checks.  Every function takes and returns
DataFrames (or table names and storage paths) so that Catalyst plans the work.
"""

__all__ = ["schema"]
