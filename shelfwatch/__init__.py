"""shelfwatch: retail price monitoring as Spark jobs.

The package cleans and merges product catalogues, extracts prices, promotions
and stock flags from landed retailer API responses, appends checked
observations to a price history, and answers latest-price, recent-history,
missing-product and data-quality questions, in batch or with Structured
Streaming.

Layout:
    functions/  column expressions (URL keys, JSON extraction, money, text)
    sources/    table readers, the catalogue CSV reader and the two stores
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs that read a folder of tables and return a result
    streaming/  incremental versions of the nightly jobs
"""

__all__ = ["session"]
