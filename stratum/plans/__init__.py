"""Jobs composed from the operators, sources and sinks, and one function per catalogue query."""
