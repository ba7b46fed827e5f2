"""Plans: reports composed from operators, and the sinks that write them."""
