"""Jobs that fit statistical models to wages and skill profiles."""
