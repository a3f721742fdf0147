"""Jobs composed from the operators: the fact build, the analysis, strategy
comparison and the ready-to-run jobs over a folder of tables."""
