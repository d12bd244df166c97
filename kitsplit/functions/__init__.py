"""Column expressions. All use built-in Spark functions, so execution stays in the JVM."""
