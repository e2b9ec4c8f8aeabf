"""shopframe: retail order analytics as Spark DataFrame jobs.

The package turns a flat extract of order lines into a five-table store model
(customers, products, postal areas, order headers, order lines), checks that
model for key, reference and length problems, merges new deliveries into it,
and answers the store's business questions (sales, margins, order economics,
customer and product behaviour, seasonal and regional trends, shipping times)
as lazy DataFrames and SQL views.

Layout:
    sources    table schemas, the model reader and an atomic table store
    functions  column-level measures (margins, shares, truncating means)
    operators  reusable DataFrame operators (rollups, key checks, upserts)
    plans      the jobs and reports, each callable as ``job(spark, root)``
    streaming  Structured Streaming jobs over delivery batches
"""

__version__ = "0.1.0"
