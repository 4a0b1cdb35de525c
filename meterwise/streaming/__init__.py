"""Structured Streaming jobs that keep the trips tables and reports current as monthly files arrive."""
