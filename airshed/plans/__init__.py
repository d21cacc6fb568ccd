"""DataFrame plans of the warehouse jobs: dimensions, readings, loads, reports and checks."""
