"""Sources and sinks: folders of text files, tables, saved models and stored results."""
