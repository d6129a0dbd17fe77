"""Runnable plans: jobs over stored zones, and report functions over a folder of tables."""
