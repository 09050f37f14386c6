"""Column expressions shared by the jobs: code tests, number parsing and text formats."""
