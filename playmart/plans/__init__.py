"""Table builds, analytic questions, audits and jobs.

Builders take and return DataFrames.  Functions named after a question take
``(spark, folder)``: they read the delivered tables of ``folder`` and return
the answer as a lazy DataFrame.
"""
