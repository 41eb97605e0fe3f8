"""Reading the file collection, decoding it, checking it and writing results."""
