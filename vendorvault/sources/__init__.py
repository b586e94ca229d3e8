"""Input readers and table sinks of the vendor warehouse."""
