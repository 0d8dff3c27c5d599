"""The opportunity change feed processed continuously with Structured Streaming."""
