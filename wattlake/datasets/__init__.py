"""One module per data domain, each containing its table definitions, parsers and load jobs.

A job is a function that takes a :class:`wattlake.plans.loading.Load`. Entry points with the signature
``(spark, landing_dir, target)`` run a job against the dataset at ``target``, or a scratch dataset
if no target is given, and return the contents of the job's table after the load.
"""
