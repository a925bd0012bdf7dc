"""Build, fit, tune, ensemble and evaluate price direction classifiers."""
