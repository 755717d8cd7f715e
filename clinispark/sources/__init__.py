"""Sources and sinks: raw extracts, clean records, the document store and exports."""
