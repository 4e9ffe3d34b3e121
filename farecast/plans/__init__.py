"""Jobs that compose the operators: preparation, modelling, reporting and the whole run."""
