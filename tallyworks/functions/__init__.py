"""Column expressions shared by the analyses. All of them run inside the JVM."""
