"""Column expressions that use only Spark SQL built-ins and run entirely in the JVM."""
