"""Column expressions that Spark lacks or defines differently. All run in the JVM, without Python UDFs."""
