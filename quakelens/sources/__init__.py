"""Sources: input tables, the raw feed archive, gazetteer dumps and the live feed."""
