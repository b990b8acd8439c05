"""DataFrame transformations. Every operator keeps partitions balanced under heavy key skew."""
