"""DataFrame building blocks. Each takes and returns DataFrames and works on
whole tables; none collects data to the driver."""
