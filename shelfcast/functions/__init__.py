"""Column expressions. All of them use built-in Spark functions and run in the JVM."""
