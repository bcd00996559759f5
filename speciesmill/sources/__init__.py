"""Data sources and sinks: tables, directory trees, message queues, databases and HTTP."""
