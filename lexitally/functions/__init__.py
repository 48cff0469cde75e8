"""JVM-side column functions: tokens, text cleanup, time and JSON payloads."""
