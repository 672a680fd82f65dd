"""The jobs. Each module holds pure DataFrame functions (inputs in, result out) and, at the
bottom, ``run_*`` functions of ``(spark, source_dir)`` that read the raw tables, run the job
and return its result."""
