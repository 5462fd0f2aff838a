"""Built-in jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write output also take a `work_dir` for their tables, topics and checkpoints. Rerunning
with the same `work_dir` resumes the job or repeats it idempotently. If it is omitted, a new
directory is created under the shared directory.
"""
