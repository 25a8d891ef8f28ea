"""Column expressions: time grids, units and ratios, labels and file names, geometry."""
