"""Column expressions shared by the jobs: time parsing, text keys, JSON tests, measures.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation with no Python on the executors.
"""
