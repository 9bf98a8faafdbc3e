"""stresslens: financial-stress scoring of consumer transaction ledgers on Spark.

From a table of account holders and a ledger of transaction deliveries the
library curates the ledger, computes spend velocity and monthly income and
spending signals, scores each holder-month with a seven-component stress
model, and rolls the scores up into cohort, holder and platform marts, with
quality gates, exports, reports and incremental and streaming refreshes.
"""

__version__ = "0.1.0"
