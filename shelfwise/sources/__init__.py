"""Sources and sinks: raw feed tables, API pages, landing-zone files."""
