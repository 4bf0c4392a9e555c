"""Sources and sinks: captured tables, shard volumes, topics, stores and logs."""
