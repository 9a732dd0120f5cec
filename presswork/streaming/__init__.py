"""Structured Streaming jobs: incremental store, section watch, URL discovery."""
