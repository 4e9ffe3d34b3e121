"""farecast: a Spark-native pricing-model pipeline.

Raw companies, shuttles and reviews are cleaned, joined into a complete model
input table, split exactly and repeatably, fitted with ordinary least squares
and scored, and summarised in grouped reports, all as DataFrame operations that
Spark plans and distributes.
"""

__version__ = "0.1.0"
