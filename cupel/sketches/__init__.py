"""Fast approximate aggregations using fixed-size data sketches."""
