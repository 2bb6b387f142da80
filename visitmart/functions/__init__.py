"""Scalar expression helpers that take and return Spark SQL expression strings.

The library uses SQL strings because each is passed to the JVM in a single call, whereas building an
expression from ``Column`` objects takes several calls per operator. The query plans are the same.
"""
