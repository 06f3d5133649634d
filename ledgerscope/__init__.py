"""ledgerscope: Spark analyses of blockchain ledger exports.

Transactions, blocks, contracts and a registry of reported scams are read as
text exports, validated per analysis, and turned into monthly activity and
gas series, rankings of contracts, miners and scams, wash-trading signals,
graph measures and data-quality reports.  Every analysis is a lazy
DataFrame-in, DataFrame-out function built from Spark's own expressions.
"""

__version__ = "0.1.0"
