"""Writers for delimited text, keyed outputs, the raw mirror and keyed tables."""
