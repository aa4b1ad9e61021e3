"""Models trained on the chart data with Spark ML."""
