"""Jobs driven by the landing table read as a stream, run by run."""
