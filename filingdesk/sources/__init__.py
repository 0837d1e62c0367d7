"""Sources and sinks: input tables, page snapshots, the warehouse and a relational database."""
