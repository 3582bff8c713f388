"""Writers: fact tables, the accumulated dataset, the location dimension, CSV
exports and the run log."""
