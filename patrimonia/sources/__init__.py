"""Sources and sinks: input tables, delivered CSV lines, warehouse layers."""
