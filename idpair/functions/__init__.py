"""Column expressions for ids, months, devices and locations; all run inside the JVM."""
