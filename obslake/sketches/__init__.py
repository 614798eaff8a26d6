"""Network-wide monitoring using bounded-size data sketches."""
