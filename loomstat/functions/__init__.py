"""Column expressions shared by the jobs (line splitting, tokenizers, pair building)."""
