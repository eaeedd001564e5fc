"""Batch reports and audits. Each is a DataFrame transformation with a `run_` entry point that reads a data folder."""
