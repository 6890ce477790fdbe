"""Sources and sinks: declared-schema scans, payload ingest, HTML extraction, table writes."""
