"""The jobs: each module holds DataFrame-to-DataFrame transforms and, beside them, job
functions of ``(spark, folder)`` that read a folder of input tables and return the result."""
