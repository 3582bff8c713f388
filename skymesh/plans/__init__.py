"""Jobs over a folder of landed tables: each reads its inputs and returns a DataFrame."""
