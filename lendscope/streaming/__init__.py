"""Structured Streaming jobs over tables read as streams."""
