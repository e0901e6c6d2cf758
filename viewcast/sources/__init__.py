"""Sources and sinks: table access, raw CSV exports, metric reports, JSON reports."""
