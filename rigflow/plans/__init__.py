"""The queries: each module holds pure DataFrame functions and ``run_*`` entry points.

A ``run_*`` function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns the result DataFrame without collecting it.
"""
