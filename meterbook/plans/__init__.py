"""Models and jobs composed from the operators: organise, stage, fact,
marts, loads and the named queries over a folder of source tables."""
