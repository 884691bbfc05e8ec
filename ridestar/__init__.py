"""Ride-hailing analytics on Spark: staging, star schema, reports and data checks."""
