"""Column expressions shared across the library.

The most widely used helpers take column names and are written as SQL expressions, which need a single JVM
call rather than a dozen per operator.
"""
