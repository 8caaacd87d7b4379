"""Scalar expression helpers. Each takes and returns Spark SQL expression strings, so evaluation stays in the JVM."""
