"""Business computations over order lines, as lazy ``DataFrame -> DataFrame`` functions."""
