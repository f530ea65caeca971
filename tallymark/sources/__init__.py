"""Readers for stored tables, text files, sockets and message topics."""
