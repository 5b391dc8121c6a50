"""quarry: DataFrame jobs for web-log and clickstream analytics, listing search,
coupon ledgers, feature engineering and model training on Apache Spark.

Every public function takes and returns Spark DataFrames (or writes through
Spark), so Catalyst plans the whole job and the work runs on executors.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
