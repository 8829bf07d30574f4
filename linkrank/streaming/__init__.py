"""Structured Streaming jobs that keep graph tables and profiles current."""
