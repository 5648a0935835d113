"""Sources and sinks: topic dumps and streams, keyed-table files, text files."""
