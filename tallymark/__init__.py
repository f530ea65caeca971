"""Spark jobs for counting text and message streams, with consumer offset tracking."""
