"""Column functions built from native Spark expressions, so all row processing stays in the JVM."""
