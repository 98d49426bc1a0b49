"""Sources and sinks: sheet tables, landing tables, workbooks and exports."""
