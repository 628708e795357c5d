"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in
functions, so the work stays inside the JVM and whole-stage code generation.
"""
