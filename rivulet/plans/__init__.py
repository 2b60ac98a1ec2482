"""Ready-made jobs over a folder of record tables, one function per job.

Each job takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``topic_records``, ``wire_records``, ``publish_requests``,
``consumer_commits`` and ``topic_catalog``, and returns a DataFrame.
Where plain SQL can state a job's answer, the SQL sits beside the job as a
constant, for checking the job against an independent engine.
"""
