"""walletscore: wallet credit scoring from lending-protocol transaction dumps, on Spark.

Raw JSON dumps are cleaned into transactions, summarised into per-wallet
behavioural features, quantile-scaled and combined into a 0-100 score with
health, trust and risk components and rule-based penalties. Every step is a
DataFrame transformation, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
