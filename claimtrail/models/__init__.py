"""Patient-level statistical models. Fitting runs in Spark; only parameters reach the driver."""
