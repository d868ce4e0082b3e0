"""Column expressions. All of them use only Spark built-ins and run in the JVM."""
