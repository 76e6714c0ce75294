"""Column expressions shared by all jobs. They use only built-in functions and run in the JVM."""
