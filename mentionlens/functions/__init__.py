"""Column expressions shared by the monitor's operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""
