"""basketlab: retail basket and coupon analytics as Spark DataFrame jobs.

The library cleans and audits grocery transaction logs, builds point-in-time
household, product and promotion features, generates next-basket candidates
(popularity, neighbourhood and factor models), ranks campaign coupons by likely
response, fuses and re-ranks lists, and evaluates them for accuracy, coverage
and business utility.

Layout:
    sources    typed reads of the eight raw tables and writers for job outputs
    functions  reusable column expressions (top-k, min-max, dataset weeks, text)
    operators  table-in, table-out building blocks grouped by domain
    plans      one function per named query, plus whole multi-step jobs
"""

__version__ = "0.1.0"
