"""Output sinks: tables with idempotent batch writes, offset ledgers and the console."""
