"""Data quality checks that report problems in a delivery or table without running a load."""
