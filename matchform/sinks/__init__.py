"""Table sinks: save modes, schema-merging appends, partitioned writes and atomic replacement."""
