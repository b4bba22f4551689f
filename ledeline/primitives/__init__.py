"""DataFrame primitives that keep partitions balanced under key skew."""
