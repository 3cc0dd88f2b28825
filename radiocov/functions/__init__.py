"""Spark SQL expression builders.

Builders take and return SQL strings, so they compose freely, work inside higher-order function
lambdas, and need only one JVM call per output column regardless of expression size.
"""
