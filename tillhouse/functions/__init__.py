"""Scalar Column-to-Column transformations. All of them run in the JVM."""
