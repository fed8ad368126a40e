"""Row-level column expressions, all evaluated inside the JVM."""
