"""Multi-step jobs and the (spark, data_dir) entry points of every query."""
