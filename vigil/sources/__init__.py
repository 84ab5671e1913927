"""Sources and sinks: table readers, the collector CSV feed, the event table and exports."""
