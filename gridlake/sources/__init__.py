"""Data sources and sinks: files, workbooks, tables, databases and topics."""
