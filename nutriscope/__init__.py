"""nutriscope: population-health indicator analytics on Spark.

The package prepares raw obesity and malnutrition estimate extracts into indicator
tables, profiles and repairs them, and answers a fixed catalogue of analyses
(rankings, trends, demographic gaps, reliability and cross-indicator comparisons).
Every analysis is a function from DataFrames to a DataFrame, built from Spark's
own column expressions so that Catalyst plans it and the work runs on executors.

Layout:
    functions/  column expressions (level bands, label normalisation, text)
    operators/  reusable DataFrame operators (aggregation, ranking, pairing, reshaping, quality)
    sources/    schemas, file / JDBC readers and writers, versioned table commits
    plans/      the analyses, preparation and profiling jobs
    streaming/  incremental preparation from a stream of raw extract files
    jobs        one entry point per job taking (spark, data_dir)
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
