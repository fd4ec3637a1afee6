"""Generic DataFrame transformations, independent of the wage and skill domain logic."""
