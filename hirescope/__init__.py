"""hirescope: Spark jobs for job-posting and call-log analytics.

The package turns landed crawl files, partner feed deliveries, stored job-board
pages and an emergency call log into clean, deduplicated and feature-rich
tables, and computes market statistics, segments and salary models over them.

Layout:
    sources/    reading the landed tables and the small rule tables
    functions/  column-expression builders (text folding, rule compilation)
    operators/  DataFrame -> DataFrame jobs (standardisation, dedup, skills, ...)
    plans/      named queries that take (spark, base_dir) and return a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
