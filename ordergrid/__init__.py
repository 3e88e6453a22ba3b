"""ordergrid: order-line analytics on Spark.

Cleans a flat order-line export, removes personal data, models it as a star
schema and validates it, then reports on delivery reliability, profit,
discounting, settlement and fraud, evaluates dashboard measures and predicts
late deliveries with Spark ML.
"""

__version__ = "0.1.0"
