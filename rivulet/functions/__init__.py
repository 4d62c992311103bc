"""Column expressions shared by the jobs: tokens, strict field parsing, payloads."""
