"""Functions callable from pipeline SQL: relative days and user functions."""
