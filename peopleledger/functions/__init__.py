"""Column expressions shared by the models and reports; all stay JVM-side."""
