"""Sources and sinks: raw readers with declared schemas, document and API readers, publishing."""
