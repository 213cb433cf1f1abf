"""Readers and writers for input tables, raw text files, stored features and models, and reports."""
