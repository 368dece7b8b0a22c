"""Sources and sinks: input tables, JSON envelope lines, the model store."""
