"""Data sources and sinks: table folders, the inbox, the warehouse and documents."""
