"""civicpay: Spark-native cleaning, harmonization and comparison of municipal payroll data.

The package turns raw payroll and job-posting extracts of two cities into cleaned, harmonized
tables and answers pay comparisons, cohort statistics, headcounts and yearly trends over them.
Everything is a lazy DataFrame transformation, so Catalyst plans each query as a whole.

Layout:
    functions/  Column expressions: text cleaning, amounts, dates, report lines.
    operators/  Reusable DataFrame operators: filters, measures, rankings, rule recoding.
    sources/    Reading raw tables and CSV, publishing catalog tables and file copies.
    plans/      The cleaning, profiling, harmonization and comparison queries and jobs.
    streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
